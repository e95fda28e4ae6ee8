"""Jobs of ``plans.shop_people`` and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.jobs.shop_insights import ORDER_RECONCILIATION_SQL
from tidewater.plans import shop_people as people
from tidewater.sources.tables import Tables


def shop_sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders by year, category and state with every subtotal."""
    t = Tables(spark, root)
    return people.sales_subtotals(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products)


SALES_SUBTOTALS_SQL = """
WITH known AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders),
lines AS (
  SELECT i.order_id, year(TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP))::INTEGER AS year, p.category, c.customer_state AS state,
         CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2)) + CAST(CAST(CAST(shipping_charges AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2)) AS amount
  FROM shop_order_items i JOIN known o ON i.order_id = o.order_id LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT product_id, MIN(product_category_name) AS category FROM shop_products GROUP BY product_id) p ON i.product_id = p.product_id
  WHERE price IS NOT NULL AND shipping_charges IS NOT NULL)
SELECT year, category, state, GROUPING(year) = 1 AS all_years, GROUPING(category) = 1 AS all_categories, GROUPING(state) = 1 AS all_states,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM lines GROUP BY CUBE (year, category, state) HAVING COUNT(*) > 0
"""


def shop_customer_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every account's city in its most frequent spelling."""
    return people.customer_cities(Tables(spark, root).shop_customers)


CUSTOMER_CITIES_SQL = """
WITH spellings AS (
  SELECT lower(trim(customer_city, ' ')) AS city, trim(customer_city, ' ') AS spelling, COUNT(*) AS n FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY ALL),
standard AS (SELECT city, spelling FROM spellings QUALIFY ROW_NUMBER() OVER (PARTITION BY city ORDER BY n DESC, spelling) = 1)
SELECT customer_id, customer_city, spelling AS standard_city FROM shop_customers LEFT JOIN standard ON lower(trim(customer_city, ' ')) = city
"""


def shop_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person over all their accounts."""
    t = Tables(spark, root)
    return people.customer_profile(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products, t.shop_payments)


CUSTOMER_PROFILE_SQL = f"""
WITH placed AS (
  SELECT DISTINCT order_id, customer_unique_id, customer_state, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS bought_at
  FROM shop_orders JOIN shop_customers USING (customer_id)),
categories AS (SELECT product_id, MIN(product_category_name) AS category FROM shop_products GROUP BY product_id HAVING category IS NOT NULL),
held AS (
  SELECT customer_unique_id, category, COUNT(DISTINCT order_id) AS n
  FROM placed JOIN shop_order_items USING (order_id) JOIN categories USING (product_id) GROUP BY ALL),
favourite AS (SELECT customer_unique_id, category FROM held QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY n DESC, category) = 1),
latest AS (
  SELECT customer_unique_id, customer_state FROM placed WHERE bought_at IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY bought_at DESC, order_id DESC) = 1),
bought AS (
  SELECT customer_unique_id, COUNT(*) AS orders, MIN(bought_at) AS first_order, MAX(bought_at) AS last_order, SUM(paid) AS total_paid
  FROM placed JOIN ({ORDER_RECONCILIATION_SQL}) USING (order_id) GROUP BY customer_unique_id)
SELECT c.customer_unique_id, c.accounts, COALESCE(b.orders, 0) AS orders, b.first_order, b.last_order, l.customer_state,
       CAST(COALESCE(b.total_paid, 0) AS DECIMAL(38,2)) AS total_paid, f.category AS favourite_category
FROM (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS accounts FROM shop_customers GROUP BY customer_unique_id) c
LEFT JOIN bought b USING (customer_unique_id) LEFT JOIN latest l USING (customer_unique_id) LEFT JOIN favourite f USING (customer_unique_id)
"""
