"""Reruns into one folder, single JSON objects, exact rounding, empty tables and file counts of stored tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from table_comparison import assert_same_bag, duck

from tidewater.etl.batches import committed
from tidewater.functions.columns import parse_single_json
from tidewater.jobs import bank, members, staff
from tidewater.plans import auction, lookups, retail
from tidewater.sources.tables import read_table

# Made-up texts: exactly one JSON value each, or not.
ONE_OBJECT = ['{"k": 3}', ' {"k":3}\n', '{"k":3,"a":[1,{"b":"]"}]}']
NOT_ONE = ['{"k":3}{"k":4}', '{"k":3} junk', '{"k":3} junk }', '{"k":3},1', '{"k":3}]', '[{"k":3}', "", None, "junk", '{"k":']


def test_only_a_single_object_is_parsed(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ONE_OBJECT + NOT_ONE)], "event_id long, props string")
    found = {r.event_id: r.prop_value for r in lookups.event_prop_value(rows).collect()}
    assert [found[i] for i in range(len(found))] == [3] * len(ONE_OBJECT) + [None] * len(NOT_ONE)
    assert rows.where(parse_single_json(F.col("props")).isNotNull()).count() == len(ONE_OBJECT)


def test_average_bid_is_rounded_once(spark):
    bids = [(str(i), f"p{i}", "X", "t", "1", "1" if i == 0 else "0", "2023") for i in range(202)]
    table = spark.createDataFrame(bids, "serial_no string, player string, country string, team string, base_price string, winning_bid string, season string")
    row = auction.country_spend(table).first()
    assert (row.avg_winning_bid, row.no_of_players, row.total_spend) == (0.0, 202, 0.0)


def test_cleaning_impact_of_an_empty_table_is_zero(spark, sf0001):
    assert set(retail.cleaning_impact(read_table(spark, sf0001, "fashion_purchases").limit(0)).first()) == {0}


def test_reruns_return_the_same_rows_and_keep_earlier_files(spark, sf0001, tmp_path):
    table, messages = str(tmp_path / "table"), str(tmp_path / "messages")
    n = read_table(spark, sf0001, "staff").count()
    first, second = (sorted(map(str, staff.staff_csv_round_trip(spark, sf0001, path).collect())) for path in (table, None))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        staff.staff_csv_round_trip(spark, sf0001, table)
    assert first == second and len(first) == n == spark.read.csv(table, header=True).count()
    for runs in (1, 2):
        sent = sorted(r.value for r in staff.staff_json_messages(spark, sf0001, messages).collect())
        assert len(sent) == n and sorted(r.value for r in spark.read.text(messages).collect()) == sorted(sent * runs)


def test_stream_reads_folders_and_respects_the_date(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "member_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "many/member_messages.parquet"))
    messages.limit(0).coalesce(1).write.parquet(str(tmp_path / "none/member_messages.parquet"))
    for root, as_of in ((sf0001, {}), (str(tmp_path / "many"), {}), (str(tmp_path / "many"), {"as_of": "2030-01-01 00:00:00"}), (str(tmp_path / "none"), {})):
        stream, batch = (sorted(map(str, job(spark, root, **as_of).collect())) for job in (members.member_stream_ingest, members.member_batch_cleanse))
        assert stream == batch


def test_missing_commit_log_is_empty_and_a_damaged_one_an_error(spark, tmp_path):
    assert committed(spark, str(tmp_path)) == []
    os.makedirs(tmp_path / "_changes")
    (tmp_path / "_changes/part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        committed(spark, str(tmp_path))


def test_monthly_balance_matches_sql(spark, sf001):
    assert_same_bag(bank.bank_monthly_balance(spark, sf001), duck(sf001), bank.MONTHLY_BALANCE_SQL)
