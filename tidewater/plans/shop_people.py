"""Shop reports about persons, places and sales totals.

A person is a ``customer_unique_id``, who may hold several accounts.  Repeated
rows of orders, lines, products and payments change nothing but where said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import cents, parse_timestamp_ntz
from tidewater.plans.shop_insights import order_reconciliation


def product_categories(products: DataFrame) -> DataFrame:
    """One category per product id: the smallest of its catalogue rows."""
    return products.where("product_category_name IS NOT NULL").groupBy("product_id").agg(F.min("product_category_name").alias("category"))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id with its customer and purchase time."""
    return (orders.select("order_id", "customer_id", parse_timestamp_ntz("order_purchase_timestamp").alias("bought_at")).dropDuplicates(["order_id"]))


def sales_subtotals(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and orders by year, category and state, with all subtotals and the grand total.

    An order has a row for each of its categories.  The task that holds them
    marks the first for each choice of columns that a subtotal keeps, so
    subtotals count marks, and orders needn't be sent on to be told apart.
    """
    known = (distinct_orders(orders).select("order_id", "customer_id", F.year("bought_at").alias("year"))
             .join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left").drop("customer_id"))
    lines = (items.select("order_id", "product_id", (cents("price") + cents("shipping_charges")).alias("amount")).where("amount IS NOT NULL")
             .join(product_categories(products), "product_id", "left")
             .groupBy("order_id", "category").agg(F.sum("amount").alias("amount")))
    kept = [("category", "state"), ("category",), ("state",), ()]
    firsts = {f"_first{i}": F.row_number().over(Window.partitionBy("order_id", *names).orderBy("order_id")) == 1 for i, names in enumerate(kept)}
    left_out = {name: F.grouping(name) == 1 for name in ("year", "category", "state")}
    counts = [F.when((left_out["category"] == F.lit("category" not in names)) & (left_out["state"] == F.lit("state" not in names)), F.count_if(first))
              for names, first in zip(kept, firsts, strict=True)]
    totals = lines.join(known, "order_id").withColumns(firsts).cube("year", "category", "state").agg(
        left_out["year"].alias("all_years"), left_out["category"].alias("all_categories"), left_out["state"].alias("all_states"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"), F.coalesce(*counts).alias("orders"))
    return totals.where("orders > 0").select("year", "category", "state", "all_years", "all_categories", "all_states", "revenue", "orders")


def customer_cities(customers: DataFrame) -> DataFrame:
    """Each account's city as stored and in one standard spelling: the most frequent of those that differ only in case and outer spaces."""
    spelling = F.trim("customer_city")
    rows = customers.select("customer_id", "customer_city", F.lower(spelling).alias("_city"))
    spellings = (customers.where("customer_city IS NOT NULL").groupBy(F.lower(spelling).alias("_city"), spelling.alias("_spelling"))
                 .agg(F.count("*").alias("_rows")))
    standard = spellings.groupBy("_city").agg(F.min(F.struct(-F.col("_rows"), F.col("_spelling")))["_spelling"].alias("standard_city"))
    return rows.join(standard, "_city", "left").select("customer_id", "customer_city", "standard_city")


def customer_profile(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per person over all their accounts: orders, first and last purchase, state, money paid and favourite category."""
    accounts = customers.select("customer_id", "customer_unique_id", "customer_state")
    placed = distinct_orders(orders).join(accounts, "customer_id")
    paid = order_reconciliation(orders, items, payments).select("order_id", "paid")
    # The latest order has the greatest time, then id; a state is known by it even if it is null.
    latest = F.max(F.when(F.col("bought_at").isNotNull(), F.struct("bought_at", "order_id", "customer_state")))
    bought = placed.join(paid, "order_id").groupBy("customer_unique_id").agg(
        F.count("*").alias("orders"), F.min("bought_at").alias("first_order"), F.max("bought_at").alias("last_order"),
        latest["customer_state"].alias("customer_state"), F.sum("paid").cast("decimal(38,2)").alias("total_paid"))
    held = (items.select("order_id", "product_id").distinct().join(product_categories(products), "product_id")
            .select("order_id", "category").distinct().join(placed.select("order_id", "customer_unique_id"), "order_id")
            .groupBy("customer_unique_id", "category").agg(F.count("*").alias("_orders")))
    favourite = held.groupBy("customer_unique_id").agg(F.min(F.struct(-F.col("_orders"), F.col("category")))["category"].alias("favourite_category"))
    people = accounts.groupBy("customer_unique_id").agg(F.count_distinct("customer_id").alias("accounts"))
    return (people.join(bought, "customer_unique_id", "left").join(favourite, "customer_unique_id", "left")
            .select("customer_unique_id", "accounts", F.coalesce("orders", F.lit(0)).alias("orders"), "first_order", "last_order", "customer_state",
                    F.coalesce("total_paid", F.lit(0)).cast("decimal(38,2)").alias("total_paid"), "favourite_category"))
