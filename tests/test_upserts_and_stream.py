"""Upserts, resumable batch application and the member stream."""

from __future__ import annotations

import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import members as member_jobs
from tidewater.jobs import upserts
from tidewater.operators.upsert import AmbiguousUpsertError, merge
from tidewater.etl import batches
from tidewater.etl.batches import apply_batches, committed
from tidewater.plans import members
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(upserts.staff_upsert, upserts.UPSERT_SQL),
                                     (upserts.staff_upsert_mapped, upserts.UPSERT_MAPPED_SQL),
                                     (upserts.staff_upsert_batches, upserts.UPSERT_BATCHES_SQL)],
                         ids=["upsert", "mapped", "batches"])
def test_upsert_jobs_match_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


SCHEMA = "id bigint, name string, salary bigint"


def test_merge_rules(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], SCHEMA)
    source = spark.createDataFrame([(2, None, 25), (3, "c", 30), (None, "m", 1)], SCHEMA)
    got = sorted(merge(target, source, ["id"]).collect(), key=lambda r: (r.id is None, r.id or 0, r.name or ""))
    assert [tuple(r) for r in got] == [(1, "a", 10), (2, None, 25), (3, "c", 30), (None, "m", 1), (None, "n", 0)]


def test_merge_refuses_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a", 10)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], SCHEMA)
    with pytest.raises(AmbiguousUpsertError):
        merge(target, source, ["id"], precheck=True)
    with pytest.raises(Exception, match="several source rows"):
        merge(target, source, ["id"]).collect()
    # Two source rows with a key the target lacks are both inserted.
    other = spark.createDataFrame([(5, "x", 1), (5, "y", 2)], SCHEMA)
    assert merge(target, other, ["id"]).count() == 3


def test_unique_key_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], SCHEMA)
    source = spark.createDataFrame([(2, "bb", 21), (3, "c", 30)], SCHEMA)
    once = merge(target, source, ["id"])
    twice = merge(once, source, ["id"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_batches_resume_after_a_stop(spark, sf001, tmp_path):
    changes = read_table(spark, sf001, "staff_updates")
    cols = upserts.CHANGE_COLUMNS
    loc = str(tmp_path / "resumed")
    apply_batches(spark, changes, "batch_no", cols, upserts.CHANGE_SCHEMA, "emp_id", "t_resumed", loc, stop_after=4)
    assert committed(spark, loc) == [1, 2, 3, 4]
    resumed = apply_batches(spark, changes, "batch_no", cols, upserts.CHANGE_SCHEMA, "emp_id", "t_resumed", loc)
    straight = apply_batches(spark, changes, "batch_no", cols, upserts.CHANGE_SCHEMA, "emp_id", "t_straight",
                             str(tmp_path / "straight"))
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0
    assert len(committed(spark, loc)) == len({r.batch_no for r in changes.select("batch_no").collect()})
    # A rerun applies nothing twice.
    again = apply_batches(spark, changes, "batch_no", cols, upserts.CHANGE_SCHEMA, "emp_id", "t_resumed", loc)
    assert again.count() == straight.count()


def test_a_batch_rewrites_only_the_parts_that_hold_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "key_buckets", lambda _: 16)
    tables = batches.stored_table(spark, "t", str(tmp_path), "id", SCHEMA)
    batches.store(tables, "t", spark.range(1000).selectExpr("id", "'x' AS name", "id AS salary"), 0)
    before = {p for p in tmp_path.rglob("part-*.parquet") if p.parent.parent.name.startswith("t-")}
    batches.upsert(tables, "t", spark.createDataFrame([(7, "y", 1)], SCHEMA), 1)
    new = {p for p in tmp_path.rglob("part-*.parquet") if p.parent.parent.name.startswith("t-")} - before
    assert len(before) == 16 and len(new) == 1
    rows = tables.read("t").collect()
    assert len(rows) == 1000 and [tuple(r) for r in rows if r.id == 7] == [(7, "y", 1)]
    with pytest.raises(Exception, match="several source rows"):
        batches.upsert(tables, "t", spark.createDataFrame([(7, "a", 1), (7, "b", 1)], SCHEMA), 2)
    assert sorted(map(str, tables.read("t").collect())) == sorted(map(str, rows)) and committed(spark, str(tmp_path)) == [0, 1]
    # A batch with a lower number that comes later still takes effect last.
    batches.upsert(tables, "t", spark.createDataFrame([(7, "z", 2), (None, "n", 3)], SCHEMA), -5)
    again = batches.stored_table(spark, "t", str(tmp_path), "id", SCHEMA).read("t")
    assert again.where("id = 7").first().name == "z" and again.count() == 1001


def test_replaying_an_old_batch_restores_its_values(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    changes = read_table(spark, sf001, "staff_updates")
    final = upserts.staff_upsert_batches(spark, sf001, table="t_replay", location=str(tmp_path / "replay"))
    first = changes.where("batch_no = 1 AND emp_id IS NOT NULL").select(*upserts.CHANGE_COLUMNS)
    replayed = merge(final, first, ["emp_id"])
    got = replayed.join(first.select("emp_id"), "emp_id", "left_semi")
    assert got.exceptAll(first).count() == 0
    assert replayed.where(F.col("emp_id").isNotNull()).groupBy("emp_id").count().where("count > 1").count() == 0


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    msgs = read_table(spark, sf001, "member_messages")
    src = str(tmp_path / "src")
    # Deliver the messages as four files, two now and two after a restart.
    msgs.repartition(4).write.parquet(str(tmp_path / "all"))
    files = sorted(p for p in os.listdir(tmp_path / "all") if p.endswith(".parquet"))
    os.makedirs(src)
    for f in files[:2]:
        os.link(tmp_path / "all" / f, os.path.join(src, f))
    from tidewater.streaming.members import ingest, rejected_messages
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = ingest(spark, src, sink, ck, max_files_per_trigger=1).count()
    for f in files[2:]:
        os.link(tmp_path / "all" / f, os.path.join(src, f))
    table = ingest(spark, src, sink, ck, max_files_per_trigger=1)
    batch = members.cleanse(msgs)
    assert first < table.count()
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0
    assert ingest(spark, src, sink, ck).count() == batch.count()
    assert rejected_messages(spark, sink).count() == members.rejected(msgs).count()


def test_stream_job_matches_batch_job(spark, sf0001):
    stream = member_jobs.member_stream_ingest(spark, sf0001)
    batch = member_jobs.member_batch_cleanse(spark, sf0001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
