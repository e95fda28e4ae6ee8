"""E-commerce reports over the five shop tables.

Conventions shared by every report:

* ids are matched with SQL equality, so null ids never match;
* text is compared exactly (case and spaces matter);
* money is summed as an exact decimal and returned as a double;
* "first occurrence" means the smallest stored position (file, row index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import cents, elapsed_seconds, money, money_sum, not_equal_keep_nulls, parse_timestamp_ntz
from tidewater.operators.relational import first_occurrence, share_of_total, single_row, top_n_per_group

PRODUCT_COLUMNS = [
    "product_id", "product_category_name", "product_name_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]


def category_payments(products: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum of payment value per product category over every product-row x line x payment match.

    A payment counts once per matching order line and once per matching
    product row, so this is not revenue.  The triple join is never built:

        payments  -> one exact sum per order
        lines     -> joined to that sum (one row per line, nothing multiplies),
                     then summed per product, which Spark combines inside each
                     task, so the best-selling product is reduced before it
                     is shuffled
        products  -> number of catalogue rows per (product, category)

    and the total is sum(rows x per-product sum), the same number as the sum
    over the triple join.  Each line crosses the network once (as two ids).
    """
    paid = (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid")))
    per_product = (items.select("product_id", "order_id")
                   .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                   .join(paid, "order_id")
                   .groupBy("product_id").agg(F.sum("paid").alias("value")))
    catalogue = (products.where(F.col("product_id").isNotNull() & F.col("product_category_name").isNotNull())
                 .groupBy("product_id", "product_category_name").agg(F.count(F.lit(1)).alias("n_rows")))
    return (catalogue.join(per_product, "product_id")
            .groupBy("product_category_name")
            .agg(F.sum(F.col("value") * F.col("n_rows")).cast("double").alias("category_wise_payment_value")))


def category_payment_lines(products: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every product row x order line x payment combination with category and payment fields.

    The output is the full bag of matches.  Lines meet payments on order id
    first (orders are small groups); the product join comes last, where the
    adaptive skew-join split handles the best-selling product.
    """
    line_keys = items.select("product_id", "order_id").where(
        F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
    paid_lines = line_keys.join(
        payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        "order_id")
    catalogue = products.select("product_id", "product_category_name").where(F.col("product_id").isNotNull())
    return paid_lines.join(catalogue, "product_id").select(
        "product_id", "order_id", "product_category_name", "payment_sequential", "payment_type",
        "payment_installments", "payment_value")


def overview(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
             payments: DataFrame) -> DataFrame:
    """One row of shop-wide distinct counts and the total paid.

    One aggregate per table (several distinct counts share one scan), then
    the one-row results are folded together without a join.
    """
    return single_row(
        customers.agg(F.count_distinct("customer_id").alias("customers"),
                      F.count_distinct("customer_state").alias("states"),
                      F.count_distinct("customer_city").alias("cities")),
        orders.agg(F.count_distinct("order_id").alias("orders")),
        items.agg(F.count_distinct("product_id").alias("products_sold"),
                  F.count_distinct("seller_id").alias("sellers")),
        products.agg(F.count_distinct("product_id").alias("catalogue_products"),
                     F.count_distinct("product_category_name").alias("categories")),
        payments.agg(F.count_distinct("payment_type").alias("payment_types"),
                     money_sum("payment_value").alias("total_paid")),
    )


def state_coverage(customers: DataFrame) -> DataFrame:
    """Per state: customer rows, distinct cities and customers per city."""
    return (customers.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count("customer_id").alias("no_of_customers"),
                 F.count_distinct("customer_city").alias("no_of_cities"))
            .withColumn("customers_per_city",
                        F.try_divide(F.col("no_of_customers").cast("double"), F.col("no_of_cities").cast("double")))
            .orderBy(F.desc("no_of_customers")))


def state_customers_approx(customers: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct persons per state, from one sketch of 2**precision counters at most per group."""
    return (customers.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", precision)).alias("approx_persons")))


def status_share(orders: DataFrame) -> DataFrame:
    """Per non-null status: distinct orders and their percent of all distinct orders (unrounded)."""
    total = orders.agg(F.count_distinct("order_id")).scalar()
    counts = (orders.where(F.col("order_status").isNotNull())
              .groupBy("order_status").agg(F.count_distinct("order_id").alias("no_of_orders")))
    return share_of_total(counts, "no_of_orders", total, "percentage_orders")


def delivery_times(orders: DataFrame) -> DataFrame:
    """Per order row: status, parsed times and the estimated and actual delivery durations in seconds."""
    purchase = parse_timestamp_ntz("order_purchase_timestamp")
    delivered = parse_timestamp_ntz("order_delivered_timestamp")
    estimated = parse_timestamp_ntz("order_estimated_delivery_date")
    return (orders.select(
        "order_status",
        purchase.alias("order_purchase_timestamp"),
        delivered.alias("order_delivered_timestamp"),
        estimated.alias("order_estimated_delivery_date"))
        .withColumns({
            "estimated_delivery_seconds": elapsed_seconds("order_purchase_timestamp", "order_estimated_delivery_date"),
            "actual_delivery_seconds": elapsed_seconds("order_purchase_timestamp", "order_delivered_timestamp"),
        })
        .orderBy(F.desc_nulls_last("actual_delivery_seconds")))


def undelivered(orders: DataFrame) -> DataFrame:
    """Delivery-time rows whose status is not exactly 'delivered' (null status kept)."""
    return delivery_times(orders).where(not_equal_keep_nulls("order_status", "delivered"))


def product_popularity(items: DataFrame) -> DataFrame:
    """Distinct orders per product, most popular first.

    Spark plans the distinct count as an aggregate on (product, order) first,
    so the best-selling product's lines are spread by order before they are
    counted.
    """
    return (items.groupBy("product_id").agg(F.count_distinct("order_id").alias("no_of_orders"))
            .orderBy(F.desc("no_of_orders")))


def product_orders_approx(items: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct orders per product: one mergeable sketch per product, small for products that sell little."""
    return items.groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", precision)).alias("approx_orders"))


def product_lines(items: DataFrame, product_id: int) -> DataFrame:
    """Every order line of one product (the filter reaches the Parquet scan)."""
    return items.where(F.col("product_id") == F.lit(product_id))


def seller_range(items: DataFrame) -> DataFrame:
    """Distinct products per seller, widest range first."""
    return (items.groupBy("seller_id").agg(F.count_distinct("product_id").alias("no_of_products"))
            .orderBy(F.desc("no_of_products")))


def price_list(items: DataFrame) -> DataFrame:
    """Distinct (product, price) pairs."""
    return items.select("product_id", "price").distinct()


def line_totals(items: DataFrame) -> DataFrame:
    """Price plus shipping summed per (order, product, price, shipping); repeated lines add up."""
    keys = ["order_id", "product_id", "price", "shipping_charges"]
    return (items.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.sum(money("price") + money("shipping_charges")).cast("double").alias("total_amount"))
            .orderBy(F.desc("total_amount")))


def category_sizes(products: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the most distinct catalogue products (ties by name)."""
    return (products.where(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name").agg(F.count_distinct("product_id").alias("no_of_products"))
            .orderBy(F.desc("no_of_products"), F.asc("product_category_name"))
            .limit(k))


def product_dedup(products_in_stored_order: DataFrame) -> DataFrame:
    """One catalogue row per product id: the first in stored order."""
    return first_occurrence(products_in_stored_order, ["product_id"])


def heaviest_products(products_in_stored_order: DataFrame, n: int = 5) -> DataFrame:
    """The n heaviest distinct products of each category (weight desc, nulls last, then id)."""
    distinct_products = product_dedup(products_in_stored_order).where(F.col("product_category_name").isNotNull())
    return top_n_per_group(distinct_products, ["product_category_name"],
                           [F.desc_nulls_last("product_weight_g"), F.asc("product_id")], n)


def largest_products(products_in_stored_order: DataFrame, n: int = 5) -> DataFrame:
    """The n largest distinct products of each category by volume (length x height x width)."""
    distinct_products = (product_dedup(products_in_stored_order)
                         .where(F.col("product_category_name").isNotNull())
                         .withColumn("volume", F.col("product_length_cm") * F.col("product_height_cm")
                                     * F.col("product_width_cm")))
    return top_n_per_group(distinct_products, ["product_category_name"],
                           [F.desc_nulls_last("volume"), F.asc("product_id")], n)


def payment_type_share(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct paid orders per payment type as a percent of all distinct orders."""
    total = orders.agg(F.count_distinct("order_id")).scalar()
    counts = payments.groupBy("payment_type").agg(F.count_distinct("order_id").alias("no_of_orders"))
    return (share_of_total(counts, "no_of_orders", total, "percentage_orders")
            .orderBy(F.desc("percentage_orders")))


def installment_share(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct paid orders per number of installments as a percent of all distinct orders."""
    total = orders.agg(F.count_distinct("order_id")).scalar()
    counts = payments.groupBy("payment_installments").agg(F.count_distinct("order_id").alias("no_orders"))
    return share_of_total(counts, "no_orders", total, "percent_orders").orderBy(F.desc("no_orders"))


def ranked_payments(payments: DataFrame) -> DataFrame:
    """Every payment's order, value and installments, highest value first."""
    return payments.select("order_id", "payment_value", "payment_installments").orderBy(F.desc("payment_value"))


def payment_type_amounts(payments: DataFrame) -> DataFrame:
    """Total paid per payment type, unknown orders included."""
    return payments.groupBy("payment_type").agg(money_sum("payment_value").alias("total_payment"))


def customer_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer, order, value and installments for every payment of a known order."""
    return (payments.select("order_id", "payment_value", "payment_installments")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .select("customer_id", "order_id", "payment_value", "payment_installments")
            .orderBy(F.desc("payment_value")))


def customer_payment_types(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer, order and payment type for every payment of a known order (not deduplicated)."""
    return (payments.select("order_id", "payment_type")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .select("customer_id", "order_id", "payment_type"))


def payment_type_summary(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment type: total paid (all payments) and distinct customers (payments of known orders).

    Distinct customers only depend on which (order, type) and (order,
    customer) pairs exist, so both sides are reduced to distinct pairs before
    the join.
    """
    totals = payment_type_amounts(payments)
    order_types = payments.select("order_id", "payment_type").distinct()
    order_customers = orders.select("order_id", "customer_id").distinct()
    customers = (order_types.join(order_customers, "order_id")
                 .groupBy("payment_type").agg(F.count_distinct("customer_id").alias("no_of_customers")))
    return totals.join(customers, "payment_type")


def order_status_values(orders: DataFrame) -> DataFrame:
    """Distinct stored status values, null included."""
    return orders.select("order_status").distinct()


def order_dedup(orders: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (nulls equal to nulls)."""
    return orders.dropDuplicates()


# The thirteen reports of the export, in export order.
EXPORT_REPORTS = [
    "shop_category_payments", "shop_payment_type_amounts", "shop_category_payment_lines",
    "shop_customer_payment_types", "shop_customer_payments", "shop_ranked_payments",
    "shop_installment_share", "shop_payment_type_share", "shop_largest_products",
    "shop_product_popularity", "shop_state_coverage", "shop_status_share", "shop_delivery_times",
]


def export_reports(customers: DataFrame, orders: DataFrame, items: DataFrame,
                   products_in_stored_order: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The thirteen export reports by name."""
    products = products_in_stored_order.drop("_stored_order")
    return {
        "shop_category_payments": category_payments(products, items, payments),
        "shop_payment_type_amounts": payment_type_amounts(payments),
        "shop_category_payment_lines": category_payment_lines(products, items, payments),
        "shop_customer_payment_types": customer_payment_types(payments, orders),
        "shop_customer_payments": customer_payments(payments, orders),
        "shop_ranked_payments": ranked_payments(payments),
        "shop_installment_share": installment_share(payments, orders),
        "shop_payment_type_share": payment_type_share(payments, orders),
        "shop_largest_products": largest_products(products_in_stored_order),
        "shop_product_popularity": product_popularity(items),
        "shop_state_coverage": state_coverage(customers),
        "shop_status_share": status_share(orders),
        "shop_delivery_times": delivery_times(orders),
    }


def seller_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Price plus shipping per seller over the order lines of known orders, each amount rounded half-up to cents first."""
    lines = items.select("order_id", "seller_id", (cents("price") + cents("shipping_charges")).alias("_amount")).where("_amount IS NOT NULL")
    return (lines.join(orders.select("order_id"), "order_id", "left_semi")
            .groupBy("seller_id").agg(F.sum("_amount").cast("decimal(38,2)").alias("revenue")))
