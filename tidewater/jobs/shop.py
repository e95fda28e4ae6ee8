"""Shop report jobs and their SQL statements of the expected results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import shop
from tidewater.session import job_folder
from tidewater.sources.catalog import point_table
from tidewater.sources.files import write_csv, write_parquet
from tidewater.sources.tables import Tables


def shop_category_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment value per product category, counting each product-row x line x payment match."""
    t = Tables(spark, root)
    return shop.category_payments(t.shop_products, t.shop_order_items, t.shop_payments)


CATEGORY_PAYMENTS_SQL = """
SELECT p.product_category_name, CAST(SUM(CAST(y.payment_value AS DECIMAL(22,4))) AS DOUBLE) AS category_wise_payment_value
FROM shop_products p JOIN shop_order_items i ON p.product_id = i.product_id
JOIN shop_payments y ON i.order_id = y.order_id
WHERE p.product_category_name IS NOT NULL
GROUP BY p.product_category_name
"""


def shop_category_payment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every product-row x order-line x payment match with category and payment fields."""
    t = Tables(spark, root)
    return shop.category_payment_lines(t.shop_products, t.shop_order_items, t.shop_payments)


CATEGORY_PAYMENT_LINES_SQL = """
SELECT p.product_id, i.order_id, p.product_category_name, y.payment_sequential, y.payment_type,
       y.payment_installments, y.payment_value
FROM shop_products p JOIN shop_order_items i ON p.product_id = i.product_id
JOIN shop_payments y ON i.order_id = y.order_id
"""


def shop_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row of shop-wide distinct counts and the total paid."""
    t = Tables(spark, root)
    return shop.overview(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products, t.shop_payments)


OVERVIEW_SQL = """
SELECT (SELECT COUNT(DISTINCT customer_id) FROM shop_customers) AS customers,
       (SELECT COUNT(DISTINCT customer_state) FROM shop_customers) AS states,
       (SELECT COUNT(DISTINCT customer_city) FROM shop_customers) AS cities,
       (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS orders,
       (SELECT COUNT(DISTINCT product_id) FROM shop_order_items) AS products_sold,
       (SELECT COUNT(DISTINCT seller_id) FROM shop_order_items) AS sellers,
       (SELECT COUNT(DISTINCT product_id) FROM shop_products) AS catalogue_products,
       (SELECT COUNT(DISTINCT product_category_name) FROM shop_products) AS categories,
       (SELECT COUNT(DISTINCT payment_type) FROM shop_payments) AS payment_types,
       (SELECT CAST(SUM(CAST(payment_value AS DECIMAL(22,4))) AS DOUBLE) FROM shop_payments) AS total_paid
"""


def shop_state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows, distinct cities and customers per city for each state."""
    return shop.state_coverage(Tables(spark, root).shop_customers)


STATE_COVERAGE_SQL = """
SELECT customer_state, COUNT(customer_id) AS no_of_customers, COUNT(DISTINCT customer_city) AS no_of_cities,
       CASE WHEN COUNT(DISTINCT customer_city) = 0 THEN NULL
            ELSE COUNT(customer_id)::DOUBLE / COUNT(DISTINCT customer_city) END AS customers_per_city
FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY customer_state
"""


def shop_state_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons per state (HyperLogLog++, 1% relative error)."""
    return shop.state_customers_approx(Tables(spark, root).shop_customers)


def shop_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per status and their percent of all distinct orders."""
    return shop.status_share(Tables(spark, root).shop_orders)


STATUS_SHARE_SQL = """
SELECT order_status, COUNT(DISTINCT order_id) AS no_of_orders,
       COUNT(DISTINCT order_id) * 100.0 / (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS percentage_orders
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
"""


def shop_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Parsed purchase, delivery and estimated times with both delivery durations, per order row."""
    return shop.delivery_times(Tables(spark, root).shop_orders)


DELIVERY_TIMES_SQL = """
WITH t AS (
  SELECT order_status,
         TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p,
         TRY_STRPTIME(order_delivered_timestamp, '%Y-%m-%d %H:%M:%S') AS d,
         TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS e
  FROM shop_orders)
SELECT order_status, p AS order_purchase_timestamp, d AS order_delivered_timestamp,
       e AS order_estimated_delivery_date,
       CAST(EPOCH(e) - EPOCH(p) AS BIGINT) AS estimated_delivery_seconds,
       CAST(EPOCH(d) - EPOCH(p) AS BIGINT) AS actual_delivery_seconds
FROM t
"""


def shop_undelivered(spark: SparkSession, root: str) -> DataFrame:
    """Delivery-time rows whose status is not exactly 'delivered' (null status included)."""
    return shop.undelivered(Tables(spark, root).shop_orders)


UNDELIVERED_SQL = f"""
SELECT * FROM ({DELIVERY_TIMES_SQL}) WHERE order_status IS DISTINCT FROM 'delivered'
"""


def shop_product_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per product, most popular first."""
    return shop.product_popularity(Tables(spark, root).shop_order_items)


PRODUCT_POPULARITY_SQL = """
SELECT product_id, COUNT(DISTINCT order_id) AS no_of_orders FROM shop_order_items GROUP BY product_id
"""


def shop_product_orders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders per product, cheaper than the exact popularity report."""
    return shop.product_orders_approx(Tables(spark, root).shop_order_items)


def most_sold_product(items: DataFrame):
    """The product id with the most order lines (ties: smallest id), as a scalar column."""
    return (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by("product_id", F.struct(-F.col("n"), F.col("product_id")))).scalar())


def shop_product_lines(spark: SparkSession, root: str, product_id: int | None = None) -> DataFrame:
    """Every line of ``product_id``; by default the product with the most lines."""
    items = Tables(spark, root).shop_order_items
    if product_id is not None:
        return shop.product_lines(items, product_id)
    return items.where(F.col("product_id") == most_sold_product(items))


PRODUCT_LINES_SQL = """
SELECT * FROM shop_order_items WHERE product_id = (
  SELECT product_id FROM shop_order_items GROUP BY product_id ORDER BY COUNT(*) DESC, product_id LIMIT 1)
"""


def shop_seller_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products per seller, widest range first."""
    return shop.seller_range(Tables(spark, root).shop_order_items)


SELLER_RANGE_SQL = """
SELECT seller_id, COUNT(DISTINCT product_id) AS no_of_products FROM shop_order_items GROUP BY seller_id
"""


def shop_price_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product, price) pairs of the order lines."""
    return shop.price_list(Tables(spark, root).shop_order_items)


PRICE_LIST_SQL = "SELECT DISTINCT product_id, price FROM shop_order_items"


def shop_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Price plus shipping summed per (order, product, price, shipping)."""
    return shop.line_totals(Tables(spark, root).shop_order_items)


LINE_TOTALS_SQL = """
SELECT order_id, product_id, price, shipping_charges,
       CAST(SUM(CAST(price AS DECIMAL(22,4)) + CAST(shipping_charges AS DECIMAL(22,4))) AS DOUBLE) AS total_amount
FROM shop_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND shipping_charges IS NOT NULL
GROUP BY order_id, product_id, price, shipping_charges
"""


def shop_category_sizes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k categories with the most distinct catalogue products."""
    return shop.category_sizes(Tables(spark, root).shop_products, k)


CATEGORY_SIZES_SQL = """
SELECT product_category_name, COUNT(DISTINCT product_id) AS no_of_products FROM shop_products
WHERE product_category_name IS NOT NULL GROUP BY product_category_name
ORDER BY no_of_products DESC, product_category_name LIMIT 5
"""


def shop_product_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per product: the first in stored order."""
    return shop.product_dedup(Tables(spark, root).ordered("shop_products"))


# DuckDB numbers the rows of a single-file scan in stored order.
_PRODUCTS_FIRST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY pos) AS rn
  FROM (SELECT *, file_row_number AS pos FROM shop_products_ordered)) WHERE rn = 1
"""

PRODUCT_DEDUP_SQL = _PRODUCTS_FIRST.replace("SELECT * EXCLUDE (rn)", "SELECT * EXCLUDE (rn, pos, file_row_number)")


def shop_heaviest_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n heaviest distinct products of each category."""
    return shop.heaviest_products(Tables(spark, root).ordered("shop_products"), n)


HEAVIEST_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category_name
                               ORDER BY product_weight_g DESC NULLS LAST, product_id) AS rn
  FROM ({PRODUCT_DEDUP_SQL}) WHERE product_category_name IS NOT NULL) WHERE rn <= 5
"""


def shop_largest_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n largest distinct products of each category by volume."""
    return shop.largest_products(Tables(spark, root).ordered("shop_products"), n)


LARGEST_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category_name ORDER BY volume DESC NULLS LAST, product_id) AS rn
  FROM (SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume FROM ({PRODUCT_DEDUP_SQL}))
  WHERE product_category_name IS NOT NULL) WHERE rn <= 5
"""


def shop_payment_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paid orders per payment type as a percent of all orders."""
    t = Tables(spark, root)
    return shop.payment_type_share(t.shop_payments, t.shop_orders)


PAYMENT_TYPE_SHARE_SQL = """
SELECT payment_type, COUNT(DISTINCT order_id) AS no_of_orders,
       COUNT(DISTINCT order_id) * 100.0 / (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS percentage_orders
FROM shop_payments GROUP BY payment_type
"""


def shop_installment_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct paid orders per installment count as a percent of all orders."""
    t = Tables(spark, root)
    return shop.installment_share(t.shop_payments, t.shop_orders)


INSTALLMENT_SHARE_SQL = """
SELECT payment_installments, COUNT(DISTINCT order_id) AS no_orders,
       COUNT(DISTINCT order_id) * 100.0 / (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS percent_orders
FROM shop_payments GROUP BY payment_installments
"""


def shop_ranked_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every payment's order, value and installments, highest value first."""
    return shop.ranked_payments(Tables(spark, root).shop_payments)


RANKED_PAYMENTS_SQL = "SELECT order_id, payment_value, payment_installments FROM shop_payments"


def shop_payment_type_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Total paid per payment type."""
    return shop.payment_type_amounts(Tables(spark, root).shop_payments)


PAYMENT_TYPE_AMOUNTS_SQL = """
SELECT payment_type, CAST(SUM(CAST(payment_value AS DECIMAL(22,4))) AS DOUBLE) AS total_payment
FROM shop_payments GROUP BY payment_type
"""


def shop_customer_payments(spark: SparkSession, root: str) -> DataFrame:
    """Customer, order, value and installments of every payment of a known order."""
    t = Tables(spark, root)
    return shop.customer_payments(t.shop_payments, t.shop_orders)


CUSTOMER_PAYMENTS_SQL = """
SELECT o.customer_id, p.order_id, p.payment_value, p.payment_installments
FROM shop_payments p JOIN shop_orders o ON p.order_id = o.order_id
"""


def shop_customer_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Customer, order and type of every payment of a known order."""
    t = Tables(spark, root)
    return shop.customer_payment_types(t.shop_payments, t.shop_orders)


CUSTOMER_PAYMENT_TYPES_SQL = """
SELECT o.customer_id, p.order_id, p.payment_type
FROM shop_payments p JOIN shop_orders o ON p.order_id = o.order_id
"""


def shop_payment_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total paid and distinct paying customers per payment type."""
    t = Tables(spark, root)
    return shop.payment_type_summary(t.shop_payments, t.shop_orders)


PAYMENT_TYPE_SUMMARY_SQL = f"""
SELECT a.payment_type, a.total_payment, c.no_of_customers
FROM ({PAYMENT_TYPE_AMOUNTS_SQL}) a JOIN (
  SELECT payment_type, COUNT(DISTINCT customer_id) AS no_of_customers FROM ({CUSTOMER_PAYMENT_TYPES_SQL})
  GROUP BY payment_type) c ON a.payment_type = c.payment_type
"""


def shop_order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The orders table without exact duplicate rows."""
    return shop.order_dedup(Tables(spark, root).shop_orders)


ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"


def shop_order_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored order statuses, null included."""
    return shop.order_status_values(Tables(spark, root).shop_orders)


ORDER_STATUS_VALUES_SQL = "SELECT DISTINCT order_status FROM shop_orders"


def shop_orders_parquet_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the raw orders to a Parquet folder and return what reads back.

    An existing ``path`` is an error and stays as it is.  Without ``path`` a
    fresh folder under the scratch root is used.
    """
    target = path or job_folder(spark, "shop_orders_parquet")
    write_parquet(Tables(spark, root).shop_orders, target)
    return spark.read.parquet(target)


ORDERS_ROUND_TRIP_SQL = "SELECT * FROM shop_orders"


def shop_order_items_repartition(spark: SparkSession, root: str, n: int = 16, shuffle: bool = True) -> DataFrame:
    """The order lines spread over n partitions, by shuffle or by merging."""
    items = Tables(spark, root).shop_order_items
    return items.repartition(n) if shuffle else items.coalesce(n)


ORDER_ITEMS_REPARTITION_SQL = "SELECT * FROM shop_order_items"


def shop_report_export(spark: SparkSession, root: str, out: str | None = None,
                       parallel_writes: int = 4, register: bool = True) -> DataFrame:
    """Write the thirteen shop reports as CSV folders and return the manifest (report, rows).

    Each report goes to its own folder ``<out>/<report>``; existing ones are
    an error and stay as they are.  Without ``out`` each run writes a fresh
    folder.  With ``register`` the catalog tables ``export_<report>`` show the
    files of the latest run, so readers need not know its folder.  Row counts
    are observed while each report is written, so every report is computed
    exactly once.  Up to ``parallel_writes`` reports are written at the same
    time, as separate Spark jobs, so small reports do not leave the cluster
    idle.
    """
    t = Tables(spark, root)
    target = out.rstrip("/") if out else job_folder(spark, "shop_reports")
    reports = shop.export_reports(t.shop_customers, t.shop_orders, t.shop_order_items,
                                  t.ordered("shop_products"), t.shop_payments)

    def export(name: str) -> tuple[str, int]:
        observation = Observation(name)
        observed = reports[name].observe(observation, F.count(F.lit(1)).alias("rows"))
        write_csv(observed, f"{target}/{name}", header=True)
        if register:
            point_table(spark, f"export_{name}", f"{target}/{name}", source="csv",
                        schema=reports[name].schema, header="true")
        return name, int(observation.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        manifest = list(pool.map(export, shop.EXPORT_REPORTS))
    return spark.createDataFrame(manifest, "report string, rows bigint")


def shop_seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per seller over the order lines of known orders, in exact cents."""
    t = Tables(spark, root)
    return shop.seller_revenue(t.shop_orders, t.shop_order_items)


SELLER_REVENUE_SQL = """
SELECT seller_id, CAST(sum(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(30,12)), 2)
    + round(CAST(CAST(shipping_charges AS VARCHAR) AS DECIMAL(30,12)), 2) AS DECIMAL(30,2))) AS DECIMAL(38,2)) AS revenue
FROM shop_order_items
WHERE price IS NOT NULL AND shipping_charges IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
GROUP BY seller_id
"""
