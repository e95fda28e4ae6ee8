"""Bucketed windows against plain Spark windows on skewed rows.

The rows are made up for the test: a third of them share one group and one
value, and nulls appear both in the group key and in the value.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import global_windows as gw


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(1, 1501):
        if i % 3 == 0:
            g, v = "hot", 100
        elif i % 17 == 0:
            g, v = None, None
        elif i % 11 == 0:
            g, v = f"g{i % 5}", None
        else:
            g, v = f"g{i % 5}", (i * 7919) % 97
        rows.append((i, g, v, (i * 31) % 13))
    return spark.createDataFrame(rows, "id bigint, grp string, val bigint, age int").cache()


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("buckets", [1, 7, 16])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_ranks_equal_plain_windows(spark, skewed, buckets, groups):
    got = gw.ranks(skewed, "val", partition_by=groups, rank_col="r", dense_col="d", buckets=buckets)
    w = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("val"))
    want = skewed.withColumns({"r": F.rank().over(w).cast("bigint"), "d": F.dense_rank().over(w).cast("bigint")})
    _same(got.select(*want.columns), want)


@pytest.mark.parametrize("buckets", [1, 5, 16])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_row_numbers_equal_plain_windows(spark, skewed, buckets, groups):
    order = [F.desc_nulls_last("val"), F.asc("id")]
    got = gw.row_numbers(skewed, order, "n", partition_by=groups, buckets=buckets)
    want = skewed.withColumn("n", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("bigint"))
    _same(got.select(*want.columns), want)


@pytest.mark.parametrize("buckets", [1, 6, 16])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_range_running_totals_equal_plain_windows(spark, skewed, buckets, groups):
    got = gw.running_totals_by_key(skewed, "age", "val", "t", "a", partition_by=groups, total_type="bigint",
                                   buckets=buckets)
    w = (Window.partitionBy(*groups).orderBy(F.asc_nulls_first("age"))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = skewed.withColumns({"t": F.sum("val").over(w).cast("bigint"), "a": F.avg("val").over(w)})
    _same(got.select(*want.columns), want)


@pytest.mark.parametrize("buckets", [1, 4, 16])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_rows_running_sums_equal_plain_windows(spark, skewed, buckets, groups):
    order = [F.asc_nulls_first("age"), F.asc("id")]
    got = gw.prefix_sums(skewed, order, {"s": "val"}, partition_by=groups, buckets=buckets)
    w = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.withColumn("s", F.sum("val").over(w))
    _same(got.select(*want.columns), want)


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_lag_lead_equal_plain_windows(spark, skewed, buckets, groups):
    got = gw.lag_lead(skewed, ["age", "id"], "val", "p", "n", partition_by=groups, buckets=buckets)
    w = Window.partitionBy(*groups).orderBy(F.asc_nulls_first("age"), F.asc_nulls_first("id"))
    want = skewed.withColumns({"p": F.lag("val").over(w), "n": F.lead("val").over(w)})
    _same(got.select(*want.columns), want)


def test_results_ignore_the_input_partitioning(spark, skewed):
    a = gw.ranks(skewed.repartition(1), "val", partition_by=["grp"], rank_col="r", dense_col="d", buckets=8)
    b = gw.ranks(skewed.repartition(13), "val", partition_by=["grp"], rank_col="r", dense_col="d", buckets=8)
    _same(a, b)
