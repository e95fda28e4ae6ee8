"""Jobs of ``plans.shop_insights`` and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import shop_insights as insights
from tidewater.sources.tables import Tables


def shop_also_bought(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k products most often bought together with each product."""
    return insights.also_bought(Tables(spark, root).shop_order_items, k)


ALSO_BOUGHT_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank_no FROM pairs)
SELECT product_id, companion_id, rank_no, orders_together,
       100.0::DOUBLE * orders_together / (SELECT COUNT(*) FROM baskets b WHERE b.product_id = r.product_id) AS share_percent
FROM ranked r WHERE rank_no <= 5
"""


def shop_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Persons of each month's newcomers who order again in later months."""
    t = Tables(spark, root)
    return insights.customer_retention(t.shop_customers, t.shop_orders)


CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP)) AS DATE) AS month
  FROM shop_orders o JOIN shop_customers c USING (customer_id) WHERE TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP) IS NOT NULL),
first AS (SELECT person, MIN(month) AS cohort_month FROM months GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_persons FROM first GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS persons, cohort_persons,
       100.0::DOUBLE * COUNT(*) / cohort_persons AS retention_percent
FROM months JOIN first USING (person) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_persons
"""


def shop_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late orders per customer state."""
    t = Tables(spark, root)
    return insights.late_deliveries(t.shop_customers, t.shop_orders)


LATE_DELIVERIES_SQL = """
WITH delivered AS (
  SELECT DISTINCT order_id, customer_id, CAST(TRY_CAST(order_delivered_timestamp AS TIMESTAMP) AS DATE) AS came,
         CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS promised
  FROM shop_orders WHERE TRY_CAST(order_delivered_timestamp AS TIMESTAMP) IS NOT NULL)
SELECT customer_state, COUNT(*) AS delivered_orders, COUNT(*) FILTER (came > promised) AS late_orders,
       100.0::DOUBLE * COUNT(*) FILTER (came > promised) / COUNT(*) AS late_percent
FROM delivered LEFT JOIN shop_customers USING (customer_id) GROUP BY customer_state
"""


def shop_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Billed and paid amounts of every order that any table knows."""
    t = Tables(spark, root)
    return insights.order_reconciliation(t.shop_orders, t.shop_order_items, t.shop_payments)


ORDER_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT order_id, CASE WHEN COUNT(*) = COUNT(price + shipping_charges) THEN
           SUM(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2)) + CAST(CAST(CAST(shipping_charges AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2))) END AS billed
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id),
paid AS (
  SELECT order_id, SUM(CAST(CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2))) AS paid
  FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM lines UNION SELECT order_id FROM paid)
SELECT order_id, order_id IN (SELECT order_id FROM shop_orders) AS in_orders, billed, paid, paid - billed AS difference
FROM (SELECT i.order_id, CAST(CASE WHEN l.order_id IS NULL THEN 0 ELSE l.billed END AS DECIMAL(38,2)) AS billed, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid
      FROM ids i LEFT JOIN lines l ON i.order_id = l.order_id LEFT JOIN paid p ON i.order_id = p.order_id)
"""


def shop_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Broken references, surplus copies and impossible times in the raw shop tables, counted."""
    t = Tables(spark, root)
    return insights.integrity_audit(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products, t.shop_payments)


INTEGRITY_AUDIT_SQL = """
SELECT 'order_customer' AS check_name, COUNT(*) AS checked_rows, COUNT(*) FILTER (NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS failed_rows
FROM shop_orders o
UNION ALL SELECT 'line_order', COUNT(*), COUNT(*) FILTER (NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id)) FROM shop_order_items i
UNION ALL SELECT 'payment_order', COUNT(*), COUNT(*) FILTER (NOT EXISTS (FROM shop_orders o WHERE o.order_id = p.order_id)) FROM shop_payments p
UNION ALL SELECT 'line_product', COUNT(*), COUNT(*) FILTER (NOT EXISTS (FROM shop_products p WHERE p.product_id = i.product_id)) FROM shop_order_items i
UNION ALL SELECT 'order_copies', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) FROM shop_orders
UNION ALL SELECT 'line_copies', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_order_items)) FROM shop_order_items
UNION ALL SELECT 'product_copies', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products)) FROM shop_products
UNION ALL SELECT 'payment_copies', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_payments)) FROM shop_payments
UNION ALL SELECT 'delivery_time', COUNT(*),
  COUNT(*) FILTER (TRY_CAST(order_delivered_timestamp AS TIMESTAMP) < TRY_CAST(order_purchase_timestamp AS TIMESTAMP)) FROM shop_orders
"""
