"""Retail reports against their SQL statements."""

from __future__ import annotations

import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import retail

CASES = [
    (retail.retail_cleaning_impact, retail.CLEANING_IMPACT_SQL),
    (retail.retail_item_catalog, retail.ITEM_CATALOG_SQL),
    (retail.retail_customer_frequency, retail.CUSTOMER_FREQUENCY_SQL),
    (retail.retail_item_frequency, retail.ITEM_FREQUENCY_SQL),
    (retail.retail_top_customers, retail.TOP_CUSTOMERS_SQL),
    (retail.retail_top_items, retail.TOP_ITEMS_SQL),
    (retail.retail_item_sales, retail.ITEM_SALES_SQL),
    (retail.retail_yearly_sales, retail.YEARLY_SALES_SQL),
    (retail.retail_monthly_sales, retail.MONTHLY_SALES_SQL),
    (retail.retail_payment_mix, retail.PAYMENT_MIX_SQL),
    (retail.retail_item_rating, retail.ITEM_RATING_SQL),
    (retail.retail_rating_range, retail.RATING_RANGE_SQL),
    (retail.retail_average_spend, retail.AVERAGE_SPEND_SQL),
    (retail.retail_running_revenue, retail.RUNNING_REVENUE_SQL),
    (retail.retail_clean_load, retail.CLEAN_LOAD_SQL),
    (retail.retail_average_spend_sql, retail.AVERAGE_SPEND_ROUNDED_SQL),
    (retail.retail_customer_segments, retail.CUSTOMER_SEGMENTS_SQL),
    (retail.retail_item_trend, retail.ITEM_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_retail_job_matches_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_running_revenue_is_independent_of_bucket_count(spark, sf001):
    from pyspark.sql import functions as F

    from tidewater.operators.global_windows import running_totals_by_key
    from tidewater.plans.retail import clean, purchase_date
    from tidewater.sources.tables import read_table
    rows = clean(read_table(spark, sf001, "fashion_purchases")).select(
        "customer_reference_id", purchase_date().alias("d"), "purchase_amount_usd")
    a = running_totals_by_key(rows, "d", "purchase_amount_usd", exact_money=True, buckets=1)
    b = running_totals_by_key(rows, "d", "purchase_amount_usd", exact_money=True, buckets=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("running_total").isNull()).count() == 0


def test_average_spend_sql_is_sorted_by_the_average(spark, sf001):
    rows = retail.retail_average_spend_sql(spark, sf001).collect()
    values = [r.average_spend for r in rows]
    assert values == sorted(values, reverse=True)


SALES = "customer_reference_id long, item_purchased string, purchase_amount_usd double, date_purchase string, review_rating double, payment_method string"


def test_segments_share_ties_and_rank_unreadable_dates_lowest(spark):
    from tidewater.plans.retail import customer_segments
    # Made-up purchases: customers 1 to 10 spend 1 to 10 dollars, but 4 and 5 the same.
    rows = [(i, "hat", 4.0 if i == 5 else float(i), "no date" if i == 10 else f"{i:02d}-01-2024", 5.0, "Cash") for i in range(1, 11)]
    got = {r.customer_reference_id: r.segment for r in customer_segments(spark.createDataFrame(rows + [rows[0]], SALES)).collect()}
    lower = lambda values, v: 1 + 5 * sum(x < v for x in values) // 10
    days, counts, spent = [*range(1, 10), 0], [2] + [1] * 9, [2.0, 2, 3, 4, 4, 6, 7, 8, 9, 10]
    assert got == {i + 1: f"{lower(days, days[i])}{lower(counts, counts[i])}{lower(spent, spent[i])}" for i in range(10)}
    assert customer_segments(spark.createDataFrame([], SALES)).count() == 0


def test_item_trend_over_a_gap_and_without_revenue(spark):
    from tidewater.plans.retail import item_trend
    rows = [(1, "hat", 10.0, "05-11-2023", 5.0, "Cash"), (1, "hat", 5.0, "06-11-2023", 5.0, "Cash"), (1, "hat", 25.0, "01-02-2024", 5.0, "Cash"),
            (1, "hat", 10.0, "01-03-2024", 5.0, "Cash"), (1, "cap", 0.0, "01-03-2024", 5.0, "Cash"), (1, "cap", 9.0, "?", 5.0, "Cash")]
    spark.range(1).createOrReplaceTempView("dated_sales")
    got = {tuple(r) for r in item_trend(spark.createDataFrame(rows, SALES)).collect()}
    assert got == {("hat", 2023, 11, 15.0, None, 15.0, 30.0), ("hat", 2024, 2, 25.0, 15.0, 25.0, 50.0), ("hat", 2024, 3, 10.0, 25.0, 35.0, 20.0),
                   ("cap", 2024, 3, 0.0, None, 0.0, None)}
    assert spark.table("dated_sales").columns == ["id"]  # the caller's view of that name is untouched
