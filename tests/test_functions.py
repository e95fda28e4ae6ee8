"""Column helpers on small made-up rows, including nulls and bad text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import (
    array_element,
    classify,
    elapsed_seconds,
    format_amount,
    money_avg,
    money_sum,
    not_equal_keep_nulls,
    parse_timestamp_ntz,
    scale_to_int,
    title_case,
    update_where,
)


def test_scale_to_int_truncates_and_tolerates_bad_text(spark):
    df = spark.createDataFrame([("12.7",), ("3",), ("x",), (None,), ("-2.5",)], "v string")
    got = [r[0] for r in df.select(scale_to_int("v", 2)).collect()]
    assert got == [25, 6, None, None, -5]


def test_classify_first_match_wins_and_default_takes_nulls(spark):
    df = spark.createDataFrame([(30,), (31,), (49,), (50,), (None,)], "age int")
    age = F.col("age")
    got = [r[0] for r in df.select(classify([(age <= 30, "Young"), (age < 50, "middle")], "Old")).collect()]
    assert got == ["Young", "middle", "middle", "Old", "Old"]


def test_update_where_and_null_keeping_inequality(spark):
    df = spark.createDataFrame([("Enginering",), ("sales",), (None,), ("Finanse ",)], "d string")
    fixed = [r[0] for r in df.select(update_where("d", {"Enginering": "Engineering"})).collect()]
    assert fixed == ["Engineering", "sales", None, "Finanse "]
    kept = [r[0] for r in df.where(not_equal_keep_nulls("d", "sales")).collect()]
    assert kept == ["Enginering", None, "Finanse "]


def test_money_sums_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (1234567.89,)], "v double")
    row = df.agg(money_sum("v").alias("s"), money_avg("v").alias("a")).first()
    assert row.s == 1234568.19
    assert abs(row.a - 1234568.19 / 3) < 1e-9


def test_format_amount_rounds_half_even_with_separators(spark):
    df = spark.createDataFrame([(2274.825,), (1234.5,), (3.045,), (0.125,)], "v double")
    got = [r[0] for r in df.select(format_amount("v", 2)).collect()]
    assert got == ["2,274.82", "1,234.50", "3.04", "0.12"]


def test_timestamps_and_elapsed_seconds(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00", "2021-01-02 00:00:01"), ("bad", "2021-01-01 00:00:00"),
                                ("2021-01-02 00:00:00", "2021-01-01 00:00:00")], "a string, b string")
    out = df.select(parse_timestamp_ntz("a").alias("a"), parse_timestamp_ntz("b").alias("b"))
    got = [tuple(r) for r in out.select("a", elapsed_seconds("a", "b")).collect()]
    assert got == [(dt.datetime(2021, 1, 1), 86401), (None, None), (dt.datetime(2021, 1, 2), -86400)]


def test_array_element_is_safe(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in df.select(array_element("a", 1)).collect()] == [2, None, None]


def test_title_case_rules(spark):
    df = spark.createDataFrame([("aNNe-marie",), ("o'dell",), ("ünal-ßøren",), ("",), (None,), ("x1y",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Anne-Marie", "O'Dell", "Ünal-Ssøren", "", None, "X1Y"]
