"""Shop reports that check or combine whole tables: co-purchases, retention, reconciliation and integrity.

Ids are matched with SQL equality, text is compared exactly, and amounts are
rounded half-up to cents before they are summed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import cents, parse_timestamp_ntz

_BASKET_SHARE = 200  # products of one basket that a task pairs with the rest of it


def also_bought(items: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others found most often in the same orders, with their share of the product's orders.

    Each unordered pair of an order is formed once, and pairs are counted
    inside the tasks before they are shuffled.  A large order is dealt out
    over several tasks: each pairs a share of its products with all of them.
    """
    baskets = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    shares = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / _BASKET_SHARE).cast("int").alias("shares"))
    sized = baskets.join(shares, "order_id")
    some = sized.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("shares")).cast("int").alias("share"), "product_id")
    others = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("product_id").alias("companion_id"))
    pairs = (some.join(others, ["order_id", "share"]).where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together")))
    both = pairs.select(F.explode(F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"))))
                        .alias("pair"), "orders_together").select("pair.*", "orders_together")
    # Spark limits each product to k rows before it shuffles them for the rank.
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), F.asc("companion_id")))
    bought = baskets.groupBy("product_id").agg(F.count("*").alias("_orders"))
    return (both.withColumn("rank_no", rank).where(F.col("rank_no") <= k).join(bought, "product_id")
            .select("product_id", "companion_id", "rank_no", "orders_together", (F.lit(100.0) * F.col("orders_together") / F.col("_orders")).alias("share_percent")))


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the persons who first ordered in a month, how many ordered again so many months later.

    Orders are reduced to each person's distinct months first, of which there
    are only as many as the calendar has.
    """
    bought = parse_timestamp_ntz("order_purchase_timestamp")
    months = (orders.select("customer_id", F.trunc(bought.cast("date"), "month").alias("month")).where("month IS NOT NULL")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months")))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    persons = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
               .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("persons")))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return (persons.withColumn("cohort_persons", cohort)
            .withColumn("retention_percent", F.lit(100.0) * F.col("persons") / F.col("cohort_persons")))


def late_deliveries(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer state, delivered orders and those that came after the promised date."""
    day = {c: parse_timestamp_ntz(c).cast("date") for c in ("order_delivered_timestamp", "order_estimated_delivery_date")}
    delivered = (orders.select("order_id", "customer_id", day["order_delivered_timestamp"].alias("delivered"), day["order_estimated_delivery_date"].alias("promised"))
                 .where("delivered IS NOT NULL").dropDuplicates(["order_id"]))
    return (delivered.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state").agg(F.count("*").alias("delivered_orders"), F.count_if(F.col("delivered") > F.col("promised")).alias("late_orders"))
            .withColumn("late_percent", F.lit(100.0) * F.col("late_orders") / F.col("delivered_orders")))


def order_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was billed and what was paid for it, for every order id in any of the three tables.

    The tables are stacked, not joined, so lines and payments of an order
    never multiply.  Rows equal in every column count once.  A line without
    price or shipping charge makes the order's bill unknown.
    """
    known = orders.select("order_id", F.lit(True).alias("known"))
    lines = items.dropDuplicates().select("order_id", (cents("price") + cents("shipping_charges")).cast("decimal(38,2)").alias("line"), F.lit(1).alias("lines"))
    paid = payments.dropDuplicates().select("order_id", cents("payment_value").cast("decimal(38,2)").alias("payment"))
    nothing = F.lit(0).cast("decimal(38,2)")
    return (known.unionByName(lines, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
            .groupBy("order_id").agg(
                F.coalesce(F.bool_or("known"), F.lit(False)).alias("in_orders"),
                F.when(F.count("line") == F.count("lines"), F.coalesce(F.sum("line"), nothing)).cast("decimal(38,2)").alias("billed"),
                F.coalesce(F.sum("payment"), nothing).cast("decimal(38,2)").alias("paid"))
            .withColumn("difference", (F.col("paid") - F.col("billed")).cast("decimal(38,2)")))


def _unknown_references(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Rows, and those whose ``key`` isn't in ``known``.  Counting per key first keeps a frequent key from filling a task."""
    per_key = rows.groupBy(key).agg(F.count("*").alias("rows"))
    found = per_key.join(known.select(key).distinct().withColumn("_known", F.lit(True)), key, "left")
    return found.agg(F.sum("rows").alias("checked_rows"), F.sum(F.when(F.col("_known").isNull(), F.col("rows"))).alias("failed_rows"))


def _surplus_copies(rows: DataFrame) -> DataFrame:
    """Rows, and those beyond the first of each set of equal rows."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows")).agg(F.sum("_rows").alias("checked_rows"), F.sum(F.col("_rows") - 1).alias("failed_rows"))


def integrity_audit(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Nine checks of the raw tables, one row each: how many rows were checked and how many failed."""
    early: Column = parse_timestamp_ntz("order_delivered_timestamp") < parse_timestamp_ntz("order_purchase_timestamp")
    checks = {
        "order_customer": _unknown_references(orders, "customer_id", customers),
        "line_order": _unknown_references(items, "order_id", orders),
        "payment_order": _unknown_references(payments, "order_id", orders),
        "line_product": _unknown_references(items, "product_id", products),
        "order_copies": _surplus_copies(orders),
        "line_copies": _surplus_copies(items),
        "product_copies": _surplus_copies(products),
        "payment_copies": _surplus_copies(payments),
        "delivery_time": orders.agg(F.count("*").alias("checked_rows"), F.count_if(early).alias("failed_rows")),
    }
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(name).alias("check_name"), count("checked_rows"), count("failed_rows")) for name, found in checks.items()])
