"""Plan checks: no Python evaluation, and no single-partition window over table rows.

A window without a partition key is only allowed over a per-bucket summary
(ordered by the bucket number), whose size is the bucket count.
"""

from __future__ import annotations

import inspect
import json

import pytest

from tidewater.jobs import auction, bank, lookups, members, retail, shop, staff

# Jobs that write or stream when called; their plans are covered by the others.
ACTING = {"shop_orders_parquet_round_trip", "shop_report_export", "retail_clean_load", "auction_typed_load",
          "staff_schema_enforce", "staff_csv_round_trip", "staff_json_messages", "member_stream_ingest"}

JOBS = [(name, fn) for module in (auction, bank, lookups, members, retail, shop, staff)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and name not in ACTING
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]]


def _nodes(tree):
    for node in tree:
        yield node


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, sf001, name, fn):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan()
        nodes = json.loads(plan.toJSON())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    classes = [n["class"] for n in _nodes(nodes)]
    assert not [c for c in classes if "Python" in c or "Pandas" in c], classes
    for n in nodes:
        if n["class"].endswith("WindowExec") and not n.get("partitionSpec"):
            assert "_bucket" in json.dumps(n.get("orderSpec")), (name, n.get("orderSpec"))
