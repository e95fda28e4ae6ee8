"""Shop reports against their SQL statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import shop

CASES = [
    (shop.shop_category_payments, shop.CATEGORY_PAYMENTS_SQL),
    (shop.shop_category_payment_lines, shop.CATEGORY_PAYMENT_LINES_SQL),
    (shop.shop_overview, shop.OVERVIEW_SQL),
    (shop.shop_state_coverage, shop.STATE_COVERAGE_SQL),
    (shop.shop_status_share, shop.STATUS_SHARE_SQL),
    (shop.shop_delivery_times, shop.DELIVERY_TIMES_SQL),
    (shop.shop_undelivered, shop.UNDELIVERED_SQL),
    (shop.shop_product_popularity, shop.PRODUCT_POPULARITY_SQL),
    (shop.shop_product_lines, shop.PRODUCT_LINES_SQL),
    (shop.shop_seller_range, shop.SELLER_RANGE_SQL),
    (shop.shop_price_list, shop.PRICE_LIST_SQL),
    (shop.shop_line_totals, shop.LINE_TOTALS_SQL),
    (shop.shop_category_sizes, shop.CATEGORY_SIZES_SQL),
    (shop.shop_product_dedup, shop.PRODUCT_DEDUP_SQL.replace("FROM shop_products_ordered", "FROM shop_products_ordered")),
    (shop.shop_heaviest_products, shop.HEAVIEST_PRODUCTS_SQL),
    (shop.shop_largest_products, shop.LARGEST_PRODUCTS_SQL),
    (shop.shop_payment_type_share, shop.PAYMENT_TYPE_SHARE_SQL),
    (shop.shop_installment_share, shop.INSTALLMENT_SHARE_SQL),
    (shop.shop_ranked_payments, shop.RANKED_PAYMENTS_SQL),
    (shop.shop_payment_type_amounts, shop.PAYMENT_TYPE_AMOUNTS_SQL),
    (shop.shop_customer_payments, shop.CUSTOMER_PAYMENTS_SQL),
    (shop.shop_customer_payment_types, shop.CUSTOMER_PAYMENT_TYPES_SQL),
    (shop.shop_payment_type_summary, shop.PAYMENT_TYPE_SUMMARY_SQL),
    (shop.shop_order_dedup, shop.ORDER_DEDUP_SQL),
    (shop.shop_order_status_values, shop.ORDER_STATUS_VALUES_SQL),
    (shop.shop_order_items_repartition, shop.ORDER_ITEMS_REPARTITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shop_job_matches_sql(spark, job, sql, which):
    import os
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_repartition_sets_the_partition_count(spark, sf001):
    assert shop.shop_order_items_repartition(spark, sf001, n=5, shuffle=True).rdd.getNumPartitions() == 5
    merged = shop.shop_order_items_repartition(spark, sf001, n=5, shuffle=False)
    assert merged.rdd.getNumPartitions() <= 5


def test_approximate_counts_stay_within_bounds(spark, sf001):
    approx = {r.product_id: r.approx_orders for r in shop.shop_product_orders_approx(spark, sf001).collect()}
    exact = {r.product_id: r.no_of_orders for r in shop.shop_product_popularity(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)
    approx_states = {r.customer_state: r.approx_persons
                     for r in shop.shop_state_customers_approx(spark, sf001).collect()}
    con = duck(sf001)
    exact_states = dict(con.execute("SELECT customer_state, COUNT(DISTINCT customer_unique_id) FROM shop_customers "
                                    "WHERE customer_state IS NOT NULL GROUP BY 1").fetchall())
    assert approx_states.keys() == exact_states.keys()
    assert all(abs(approx_states[k] - exact_states[k]) <= 0.05 * exact_states[k] + 2 for k in exact_states)


def test_seller_revenue_matches_sql(spark, sf001):
    assert_same_bag(shop.shop_seller_revenue(spark, sf001), duck(sf001), shop.SELLER_REVENUE_SQL)
