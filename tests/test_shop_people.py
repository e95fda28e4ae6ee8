"""Profiles, cities and subtotals against SQL and against each other."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from table_comparison import assert_same_bag, duck

from tidewater.jobs import shop, shop_people
from tidewater.plans.shop_people import customer_cities, customer_profile, sales_subtotals
from tidewater.sources.tables import Tables

CASES = [
    (shop_people.shop_sales_subtotals, shop_people.SALES_SUBTOTALS_SQL),
    (shop_people.shop_customer_cities, shop_people.CUSTOMER_CITIES_SQL),
    (shop_people.shop_customer_profile, shop_people.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_grand_total_is_the_revenue_of_all_sellers(spark, sf001):
    total = shop_people.shop_sales_subtotals(spark, sf001).where("all_years AND all_categories AND all_states").collect()
    sellers = shop.shop_seller_revenue(spark, sf001).agg(F.sum("revenue")).first()[0]
    assert len(total) == 1 and total[0].revenue == sellers


def test_subtotals_count_each_order_once(spark):
    table = spark.createDataFrame
    customers = table([(1, "X"), (2, None), (3, "X"), (3, "Y"), (3, "Y")], "customer_id long, customer_state string")  # an account in two states
    orders = table([(10, 1, "2021-01-02 00:00:00"), (10, 1, "2021-01-02 00:00:00"), (11, 3, "2022-01-02 00:00:00"), (12, 2, "soon"), (13, None, "soon")],
                   "order_id long, customer_id long, order_purchase_timestamp string")
    items = table([(10, 100, 1.0), (10, 100, 1.0), (10, 101, 2.0), (10, None, 4.0), (11, 100, 8.0), (11, 101, 16.0), (12, 100, 32.0), (13, 102, 64.0),
                   (13, 100, None), (99, 100, 128.0), (None, 100, 256.0)], "order_id long, product_id long, price double").withColumn("shipping_charges", F.lit(0.0))
    products = table([(100, "b"), (100, "c"), (101, "a"), (102, None)], "product_id long, product_category_name string")
    rows = sales_subtotals(customers, orders, items, products).collect()
    got = {tuple("all" if r[f"all_{many}"] else r[one] for one, many in (("year", "years"), ("category", "categories"), ("state", "states"))):
           (int(r.revenue), r.orders) for r in rows}
    assert len(rows) == len(got) == 37
    assert got["all", "all", "all"] == (8 + 3 * 24 + 96, 4) and got[2022, "all", "Y"] == (48, 1) and got[2022, "b", "Y"] == (16, 1)
    assert got["all", "all", "X"] == (32, 2) and got["all", None, "all"] == (68, 2) and got[None, "all", None] == (96, 2)
    assert sales_subtotals(customers, orders, items.limit(0), products).count() == 0


def test_subtotals_send_no_order_once_for_each(spark, sf001):
    t = Tables(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales_subtotals(t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    last = next(line for line in plan.splitlines() if "Exchange" in line)
    assert plan.count("Exchange") == 9 and "year" in last and "order_id" not in last


def test_profile_of_repeated_and_unknown_rows(spark):
    table = spark.createDataFrame
    customers = table([(1, "ann", "X"), (1, "ann", "X"), (2, "ann", "Y"), (3, None, "Z"), (4, "bob", None), (5, "cai", "W")],
                      "customer_id long, customer_unique_id string, customer_state string")
    orders = table([(10, 1, "2021-01-02 00:00:00"), (10, 1, "2021-01-02 00:00:00"), (11, 2, "2021-01-02 00:00:00"), (12, 3, "2021-01-03 00:00:00"),
                    (13, 4, "soon"), (14, None, "2021-01-04 00:00:00")], "order_id long, customer_id long, order_purchase_timestamp string")
    items = table([(10, 1, 100), (10, 2, 101), (10, 3, 102), (11, 1, 101), (11, 2, 101), (11, 3, None), (12, 1, 100), (13, 1, 103), (99, 1, 100)],
                  "order_id long, order_item_id int, product_id long").selectExpr("*", "1.0D AS price", "0.0D AS shipping_charges")
    products = table([(100, "b"), (100, "c"), (101, "é"), (102, "b"), (103, None)], "product_id long, product_category_name string")
    payments = table([(10, 1, 5.0), (10, 1, 5.0), (10, 2, 1.5), (11, 1, 2.0), (12, 1, 9.0)], "order_id long, payment_sequential int, payment_value double")
    day, nothing = datetime(2021, 1, 2), Decimal("0.00")
    assert {tuple(r) for r in customer_profile(customers, orders, items, products, payments).collect()} == {
        ("ann", 2, 3, day, day, "Y", Decimal("15.00"), "é"), (None, 1, 0, None, None, None, nothing, None),
        ("bob", 1, 1, None, None, None, nothing, None), ("cai", 1, 0, None, None, None, nothing, None)}


def test_standard_cities_settle(spark):
    cities = ["Lima", " lima", "LIMA ", "lima", "Köln", "köln", "KÖLN", "San  Juan", "san juan", None, " "]
    rows = customer_cities(spark.createDataFrame(list(enumerate(cities)), "customer_id long, customer_city string"))
    once = {r.customer_id: r.standard_city for r in rows.collect()}
    assert [once[i] for i in range(len(cities))] == ["lima"] * 4 + ["KÖLN"] * 3 + ["San  Juan", "san juan", None, ""]
    again = customer_cities(rows.select("customer_id", F.col("standard_city").alias("customer_city")))
    assert {r.customer_id: r.standard_city for r in again.collect()} == once
