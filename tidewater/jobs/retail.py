"""Retail sales jobs and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import retail, retail_model
from tidewater.session import scratch_root
from tidewater.sources.catalog import replace_table
from tidewater.sources.tables import Tables


def _sales(spark, root):
    return Tables(spark, root).fashion_purchases


CLEAN_SQL = """
SELECT *, day(d)::INT AS day, month(d)::INT AS month, year(d)::INT AS year FROM (
  SELECT *, TRY_STRPTIME(date_purchase, '%d-%m-%Y')::DATE AS d FROM fashion_purchases
  WHERE customer_reference_id IS NOT NULL AND item_purchased IS NOT NULL AND purchase_amount_usd IS NOT NULL
    AND date_purchase IS NOT NULL AND review_rating IS NOT NULL AND payment_method IS NOT NULL)
"""
CLEAN_LOAD_SQL = f"SELECT * EXCLUDE (d) FROM ({CLEAN_SQL})"


def retail_clean_load(spark: SparkSession, root: str, table: str = "retail_purchases_clean",
                      location: str | None = None) -> DataFrame:
    """Clean the raw purchases, add date parts and write them as a table, replacing any earlier version."""
    where = location or f"{scratch_root(spark).rstrip('/')}/tables/{table}"
    return replace_table(retail.clean_with_date_parts(_sales(spark, root)), table, where)


def retail_cleaning_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows, customers and items before and after dropping rows with nulls."""
    return retail.cleaning_impact(_sales(spark, root))


CLEANING_IMPACT_SQL = """
SELECT COUNT(*) AS rows_before,
       COUNT(DISTINCT customer_reference_id) + MAX(CASE WHEN customer_reference_id IS NULL THEN 1 ELSE 0 END) AS customers_before,
       COUNT(DISTINCT item_purchased) + MAX(CASE WHEN item_purchased IS NULL THEN 1 ELSE 0 END) AS items_before,
       (SELECT COUNT(*) FROM ({c})) AS rows_after,
       (SELECT COUNT(DISTINCT customer_reference_id) FROM ({c})) AS customers_after,
       (SELECT COUNT(DISTINCT item_purchased) FROM ({c})) AS items_after
FROM fashion_purchases
""".format(c=CLEAN_SQL)


def retail_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct items of the cleaned purchases."""
    return retail.item_catalog(_sales(spark, root))


ITEM_CATALOG_SQL = f"SELECT DISTINCT item_purchased FROM ({CLEAN_SQL})"


def retail_customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned purchases per customer, most frequent first."""
    return retail.customer_frequency(_sales(spark, root))


CUSTOMER_FREQUENCY_SQL = f"""
SELECT customer_reference_id, COUNT(*) AS purchases FROM ({CLEAN_SQL}) GROUP BY customer_reference_id
"""


def retail_item_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned purchases per item, most frequent first."""
    return retail.item_frequency(_sales(spark, root))


ITEM_FREQUENCY_SQL = f"SELECT item_purchased, COUNT(*) AS purchases FROM ({CLEAN_SQL}) GROUP BY item_purchased"


def retail_top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customers with the largest cleaned spend."""
    return retail.top_customers(_sales(spark, root), k)


TOP_CUSTOMERS_SQL = f"""
SELECT customer_reference_id, CAST(SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS DOUBLE) AS total_amount_spent
FROM ({CLEAN_SQL}) GROUP BY customer_reference_id ORDER BY total_amount_spent DESC, customer_reference_id LIMIT 10
"""


def retail_top_items(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    """The k items with the largest cleaned revenue (all items when k is None)."""
    return retail.top_items(_sales(spark, root), k)


TOP_ITEMS_SQL = f"""
SELECT item_purchased, CAST(SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS DOUBLE) AS total_revenue
FROM ({CLEAN_SQL}) GROUP BY item_purchased ORDER BY total_revenue DESC, item_purchased LIMIT 10
"""


def retail_item_sales(spark: SparkSession, root: str, item: str = "Wallet") -> DataFrame:
    """Every cleaned sale of one item."""
    return retail.item_sales(_sales(spark, root), item)


ITEM_SALES_SQL = f"SELECT * FROM ({CLEAN_LOAD_SQL}) WHERE item_purchased = 'Wallet'"


def retail_yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned revenue per purchase year."""
    return retail.yearly_sales(_sales(spark, root))


YEARLY_SALES_SQL = f"""
SELECT year, CAST(SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS DOUBLE) AS total_sales_amount
FROM ({CLEAN_SQL}) GROUP BY year
"""


def retail_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned revenue per purchase year and month."""
    return retail.monthly_sales(_sales(spark, root))


MONTHLY_SALES_SQL = f"""
SELECT year, month, CAST(SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS DOUBLE) AS total_sales_amount
FROM ({CLEAN_SQL}) GROUP BY year, month
"""


def retail_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned purchases per payment method."""
    return retail.payment_mix(_sales(spark, root))


PAYMENT_MIX_SQL = f"SELECT payment_method, COUNT(*) AS purchases FROM ({CLEAN_SQL}) GROUP BY payment_method"


def retail_item_rating(spark: SparkSession, root: str) -> DataFrame:
    """Average rating per item as two-decimal text, best first."""
    return retail.item_rating(_sales(spark, root))


ITEM_RATING_SQL = f"""
SELECT item_purchased, format('{{:,.2f}}', ROUND_EVEN(AVG(review_rating)::DECIMAL(38,10), 2)) AS average_rating
FROM ({CLEAN_SQL}) GROUP BY item_purchased
"""


def retail_rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest rating per item."""
    return retail.rating_range(_sales(spark, root))


RATING_RANGE_SQL = f"""
SELECT item_purchased, MAX(review_rating) AS max_rating, MIN(review_rating) AS min_rating
FROM ({CLEAN_SQL}) GROUP BY item_purchased
"""


def retail_average_spend(spark: SparkSession, root: str) -> DataFrame:
    """Average purchase per customer, as a rounded number and as display text."""
    return retail.average_spend(_sales(spark, root))


AVERAGE_SPEND_SQL = f"""
SELECT customer_reference_id, ROUND(m, 2)::DOUBLE AS average_spend,
       format('{{:,.2f}}', ROUND_EVEN(m, 2)) AS average_spend_text
FROM (SELECT customer_reference_id, (AVG(CAST(purchase_amount_usd AS DECIMAL(22,4))))::DECIMAL(38,6) AS m
      FROM ({CLEAN_SQL}) GROUP BY customer_reference_id)
"""


def retail_average_spend_sql(spark: SparkSession, root: str) -> DataFrame:
    """Average purchase per customer in Spark SQL, ordered by the average."""
    return retail.average_spend_sql(_sales(spark, root))


AVERAGE_SPEND_ROUNDED_SQL = f"""
SELECT customer_reference_id,
       ROUND((AVG(CAST(purchase_amount_usd AS DECIMAL(22,4))))::DECIMAL(38,6), 2)::DOUBLE AS average_spend
FROM ({CLEAN_SQL}) GROUP BY customer_reference_id
"""


def retail_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running total and mean of cleaned revenue in purchase-date order."""
    return retail.running_revenue(_sales(spark, root))


RUNNING_REVENUE_SQL = f"""
SELECT customer_reference_id, item_purchased, d AS purchase_date, purchase_amount_usd,
       CAST(SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) OVER w AS DOUBLE) AS running_total,
       CAST(AVG(CAST(purchase_amount_usd AS DECIMAL(22,4))) OVER w AS DOUBLE) AS running_average
FROM ({CLEAN_SQL})
WINDOW w AS (ORDER BY d ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def retail_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer."""
    return retail.customer_segments(_sales(spark, root))


CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT customer_reference_id, MAX(d) AS last_purchase, COUNT(*) AS purchases,
         SUM(CAST(CAST(CAST(purchase_amount_usd AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2)))::DECIMAL(38,2) AS total_spend
  FROM ({CLEAN_SQL}) GROUP BY customer_reference_id),
scored AS (
  SELECT *, (1 + 5 * (RANK() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // COUNT(*) OVER ())::INT AS recency_score,
         (1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER ())::INT AS frequency_score,
         (1 + 5 * (RANK() OVER (ORDER BY total_spend) - 1) // COUNT(*) OVER ())::INT AS spend_score
  FROM customers)
SELECT *, recency_score::VARCHAR || frequency_score::VARCHAR || spend_score::VARCHAR AS segment FROM scored
"""


def retail_item_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of each item with its previous month, year to date and share."""
    return retail.item_trend(_sales(spark, root))


ITEM_TREND_SQL = f"""
WITH months AS (
  SELECT item_purchased, year, month, SUM(CAST(purchase_amount_usd AS DECIMAL(22,4))) AS a
  FROM ({CLEAN_SQL}) WHERE d IS NOT NULL GROUP BY ALL)
SELECT item_purchased, year, month, a::DOUBLE AS sales_amount,
       (SELECT e.a FROM months e WHERE e.item_purchased = m.item_purchased AND (e.year, e.month) < (m.year, m.month)
        ORDER BY e.year DESC, e.month DESC LIMIT 1)::DOUBLE AS previous_amount,
       (SELECT SUM(e.a) FROM months e WHERE e.item_purchased = m.item_purchased AND e.year = m.year AND e.month <= m.month)::DOUBLE AS year_to_date_amount,
       100 * a::DOUBLE / NULLIF((SELECT SUM(e.a) FROM months e WHERE e.item_purchased = m.item_purchased), 0)::DOUBLE AS share_percent
FROM months m
"""


def retail_repurchase_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely each customer is to buy again in the month after the last one of the table, learnt from all earlier months."""
    return retail_model.repurchase_model(_sales(spark, root))
