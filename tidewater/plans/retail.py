"""Retail sales reports over fashion purchases.

Every report except the cleaning-impact summary first drops rows with a null
in any column, so a missing rating also removes that sale from revenue.
Purchase dates are day-first text 'dd-MM-yyyy'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import cents, format_amount, money, money_sum
from tidewater.operators.global_windows import ranks, running_totals_by_key
from tidewater.sources.views import sql_over_views

DATE_FORMAT = "dd-MM-yyyy"


def clean(sales: DataFrame) -> DataFrame:
    """Drop every row with a null in any column."""
    return sales.dropna(how="any")


def purchase_date(c: str = "date_purchase"):
    """The day-first purchase date text as a date (null when it does not parse)."""
    return F.try_to_date(F.col(c), DATE_FORMAT)


def clean_with_date_parts(sales: DataFrame) -> DataFrame:
    """Cleaned rows plus day, month and year of purchase (null when the date text does not parse)."""
    d = purchase_date()
    return clean(sales).withColumns({"day": F.dayofmonth(d), "month": F.month(d), "year": F.year(d)})


def cleaning_impact(sales: DataFrame) -> DataFrame:
    """Rows, distinct customers and distinct items before and after dropping null rows.

    Null counts as one value in the distinct counts, so each distinct count is
    ``count(DISTINCT x) + (1 if any x is null)``; all six numbers come from
    one pass over the table.
    """
    no_null = F.lit(True)
    for c in sales.columns:
        no_null = no_null & F.col(c).isNotNull()

    def distinct_with_null(c, cond=None):
        col = F.col(c) if cond is None else F.when(cond, F.col(c))
        has_null = F.col(c).isNull() if cond is None else (cond & F.col(c).isNull())
        return F.count_distinct(col) + F.coalesce(F.max(F.when(has_null, 1).otherwise(0)), F.lit(0))

    return sales.agg(
        F.count(F.lit(1)).alias("rows_before"),
        distinct_with_null("customer_reference_id").cast("bigint").alias("customers_before"),
        distinct_with_null("item_purchased").cast("bigint").alias("items_before"),
        F.count(F.when(no_null, 1)).alias("rows_after"),
        F.count_distinct(F.when(no_null, F.col("customer_reference_id"))).alias("customers_after"),
        F.count_distinct(F.when(no_null, F.col("item_purchased"))).alias("items_after"),
    )


def item_catalog(sales: DataFrame) -> DataFrame:
    """Sorted distinct items of the cleaned purchases."""
    return clean(sales).select("item_purchased").distinct().orderBy("item_purchased")


def customer_frequency(sales: DataFrame) -> DataFrame:
    """Cleaned purchases per customer, most first."""
    return (clean(sales).groupBy("customer_reference_id").agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc("purchases")))


def item_frequency(sales: DataFrame) -> DataFrame:
    """Cleaned purchases per item, most first."""
    return (clean(sales).groupBy("item_purchased").agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc("purchases")))


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total spend (ties by id)."""
    return (clean(sales).groupBy("customer_reference_id")
            .agg(money_sum("purchase_amount_usd").alias("total_amount_spent"))
            .orderBy(F.desc("total_amount_spent"), F.asc("customer_reference_id"))
            .limit(k))


def top_items(sales: DataFrame, k: int | None = 10) -> DataFrame:
    """The k items with the largest revenue (ties by name); all items when k is None."""
    ranked = (clean(sales).groupBy("item_purchased")
              .agg(money_sum("purchase_amount_usd").alias("total_revenue"))
              .orderBy(F.desc("total_revenue"), F.asc("item_purchased")))
    return ranked if k is None else ranked.limit(k)


def item_sales(sales: DataFrame, item: str = "Wallet") -> DataFrame:
    """Cleaned sales of one item with their date parts."""
    return clean_with_date_parts(sales).where(F.col("item_purchased") == F.lit(item))


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Cleaned revenue per purchase year (null year for unparseable dates)."""
    return (clean_with_date_parts(sales).groupBy("year")
            .agg(money_sum("purchase_amount_usd").alias("total_sales_amount"))
            .orderBy(F.desc_nulls_last("year")))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Cleaned revenue per purchase year and month."""
    return (clean_with_date_parts(sales).groupBy("year", "month")
            .agg(money_sum("purchase_amount_usd").alias("total_sales_amount"))
            .orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month")))


def payment_mix(sales: DataFrame) -> DataFrame:
    """Cleaned purchases per payment method."""
    return clean(sales).groupBy("payment_method").agg(F.count(F.lit(1)).alias("purchases"))


def item_rating(sales: DataFrame) -> DataFrame:
    """Average rating per item as two-decimal text, sorted by the numeric mean (best first)."""
    return (clean(sales).groupBy("item_purchased").agg(F.avg("review_rating").alias("_mean"))
            .orderBy(F.desc("_mean"))
            .select("item_purchased", format_amount("_mean", 2).alias("average_rating")))


def rating_range(sales: DataFrame) -> DataFrame:
    """Highest and lowest review rating per item."""
    return (clean(sales).groupBy("item_purchased")
            .agg(F.max("review_rating").alias("max_rating"), F.min("review_rating").alias("min_rating")))


def average_spend(sales: DataFrame) -> DataFrame:
    """Mean purchase per customer: rounded half-up as a number and half-even as display text."""
    mean = F.avg(money("purchase_amount_usd"))
    return (clean(sales).groupBy("customer_reference_id").agg(mean.alias("_mean"))
            .orderBy(F.desc("_mean"))
            .select("customer_reference_id",
                    F.round("_mean", 2).cast("double").alias("average_spend"),
                    format_amount("_mean", 2).alias("average_spend_text")))


AVERAGE_SPEND_QUERY = """
SELECT customer_reference_id,
       CAST(ROUND(AVG(CAST(purchase_amount_usd AS DECIMAL(22,4))), 2) AS DOUBLE) AS average_spend
FROM {cleaned_sales}
GROUP BY customer_reference_id
ORDER BY 2 DESC
"""


def average_spend_sql(sales: DataFrame) -> DataFrame:
    """Average purchase per customer rounded half-up to cents, written in Spark SQL over a view."""
    return sql_over_views(sales.sparkSession, AVERAGE_SPEND_QUERY, cleaned_sales=clean(sales))


def running_revenue(sales: DataFrame) -> DataFrame:
    """Running total and mean of cleaned revenue over the whole table in purchase-date order.

    Rows of one date share values; null dates come first.  Computed with the
    distributed running-total operator, never a single-partition window.
    """
    rows = clean(sales).select("customer_reference_id", "item_purchased",
                               purchase_date().alias("purchase_date"), "purchase_amount_usd")
    return running_totals_by_key(rows, "purchase_date", "purchase_amount_usd",
                                 total_col="running_total", avg_col="running_average", exact_money=True)


def customer_segments(sales: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    A score follows from the share of customers with a strictly lower value.
    How many there are is counted over the distinct values in range buckets,
    so no task sees all customers.
    """
    customers = clean(sales).groupBy("customer_reference_id").agg(
        F.max(purchase_date()).alias("last_purchase"), F.count("*").alias("purchases"),
        F.sum(cents("purchase_amount_usd")).cast("decimal(38,2)").alias("total_spend"))
    scores = {"last_purchase": "recency_score", "purchases": "frequency_score", "total_spend": "spend_score"}
    everyone, out = customers.agg(F.count("*")).scalar(), customers
    for measure, score in scores.items():
        out = ranks(out, measure, descending=False, nulls_last=False, rank_col="_rank", dense_col=None)
        out = out.withColumn(score, (1 + F.floor(5 * (F.col("_rank") - 1) / everyone)).cast("int")).drop("_rank")
    return out.select(*customers.columns, *scores.values(), F.concat(*[F.col(c).cast("string") for c in scores.values()]).alias("segment"))


ITEM_TREND_QUERY = """
WITH months AS (
  SELECT item_purchased, year, month, SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS amount
  FROM {dated_sales} WHERE year IS NOT NULL AND month IS NOT NULL
  GROUP BY item_purchased, year, month)
SELECT item_purchased, year, month, CAST(amount AS DOUBLE) AS sales_amount,
       CAST(LAG(amount) OVER (PARTITION BY item_purchased ORDER BY year, month) AS DOUBLE) AS previous_amount,
       CAST(SUM(amount) OVER (PARTITION BY item_purchased, year ORDER BY month) AS DOUBLE) AS year_to_date_amount,
       100 * CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY item_purchased) AS DOUBLE), 0) AS share_percent
FROM months
"""


def item_trend(sales: DataFrame) -> DataFrame:
    """Monthly revenue of each item beside its previous month, year to date and share of the item's whole revenue, in Spark SQL.

    The windows run over monthly sums: an item has as many rows as it has months with a sale.
    """
    return sql_over_views(sales.sparkSession, ITEM_TREND_QUERY, dated_sales=clean_with_date_parts(sales))
