"""Session scratch folder and catalog table versioning."""

from __future__ import annotations

import os
import uuid

import pytest

from tidewater.session import job_folder, scratch_root


def test_scratch_root_is_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
