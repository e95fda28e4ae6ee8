"""Loading the shop tables into clean stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.etl.shop_load import TABLES, load_clean
from tidewater.session import scratch_root
from tidewater.sources.tables import read_table


def shop_clean_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store clean versions of the five shop tables and a quarantine, and return each table's row counts."""
    where = location or f"{scratch_root(spark).rstrip('/')}/tables/shop_clean"
    return load_clean({name: read_table(spark, root, name) for name in TABLES}, where)


CLEAN_LOAD_SQL = """
WITH orders AS (SELECT DISTINCT * FROM shop_orders),
clean_orders AS (SELECT * FROM orders WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
lines AS (SELECT DISTINCT * FROM shop_order_items),
payments AS (SELECT DISTINCT * FROM shop_payments),
counts AS (
  SELECT 'shop_customers' AS table_name, (SELECT COUNT(*) FROM shop_customers) AS read_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS single,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS kept_rows
  UNION ALL SELECT 'shop_products', (SELECT COUNT(*) FROM shop_products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products))
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM orders), (SELECT COUNT(*) FROM clean_orders)
  UNION ALL SELECT 'shop_order_items', (SELECT COUNT(*) FROM shop_order_items), (SELECT COUNT(*) FROM lines),
         (SELECT COUNT(*) FROM lines WHERE order_id IN (SELECT order_id FROM clean_orders) AND product_id IN (SELECT product_id FROM shop_products))
  UNION ALL SELECT 'shop_payments', (SELECT COUNT(*) FROM shop_payments), (SELECT COUNT(*) FROM payments),
         (SELECT COUNT(*) FROM payments WHERE order_id IN (SELECT order_id FROM clean_orders)))
SELECT table_name, read_rows, read_rows - single AS copies_removed, single - kept_rows AS quarantined_rows, kept_rows FROM counts
"""
