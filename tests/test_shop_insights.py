"""Co-purchases, retention, late deliveries, reconciliation and audit against SQL and small made-up cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import shop_insights as jobs
from tidewater.plans import shop_insights as insights
from tidewater.sources.tables import Tables

CASES = [
    (jobs.shop_also_bought, jobs.ALSO_BOUGHT_SQL),
    (jobs.shop_customer_retention, jobs.CUSTOMER_RETENTION_SQL),
    (jobs.shop_late_deliveries, jobs.LATE_DELIVERIES_SQL),
    (jobs.shop_order_reconciliation, jobs.ORDER_RECONCILIATION_SQL),
    (jobs.shop_integrity_audit, jobs.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_a_basket_of_2000_products(spark):
    rows = [(1, i) for i in range(2000)] + [(2, 7), (2, 8), (2, 8), (3, 7), (3, 8), (4, 7), (5, 5000)]
    got = insights.also_bought(spark.createDataFrame(rows, "order_id long, product_id long"), k=2).collect()
    assert len(got) == 2 * 2000
    of = {(r.product_id, r.rank_no): (r.companion_id, r.orders_together, r.share_percent) for r in got}
    assert of[7, 1] == (8, 3, 75.0) and of[8, 1] == (7, 3, 100.0) and of[7, 2] == (0, 1, 25.0) and of[0, 2] == (2, 1, 100.0)


def test_amounts_never_multiply(spark):
    orders = spark.createDataFrame([(1,), (1,), (2,)], "order_id long")
    items = spark.createDataFrame([(1, 1, 1.005, 0.0), (1, 2, 2.0, 1.0), (1, 2, 2.0, 1.0), (3, 1, 5.0, None), (3, 2, 5.0, 1.0)],
                                  "order_id long, order_item_id int, price double, shipping_charges double")
    payments = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0), (4, 1, 9.99)], "order_id long, payment_sequential int, payment_value double")
    got = {tuple(r) for r in insights.order_reconciliation(orders, items, payments).collect()}
    d = Decimal
    assert got == {(1, True, d("4.01"), d("6.00"), d("1.99")), (2, True, d("0.00"), d("0.00"), d("0.00")), (3, False, None, d("0.00"), None),
                   (4, False, d("0.00"), d("9.99"), d("9.99"))}


def test_orders_without_an_id_are_reconciled_together(spark):
    orders = spark.createDataFrame([(None,), (None,), (1,)], "order_id long")
    items = spark.createDataFrame([(None, 1, 2.0, 0.5), (None, 1, 2.0, 0.5), (None, 2, 4.0, 0.0), (1, 1, None, 1.0)],
                                  "order_id long, order_item_id int, price double, shipping_charges double")
    payments = spark.createDataFrame([(None, 1, 3.0), (None, 1, 3.0), (1, 1, None)], "order_id long, payment_sequential int, payment_value double")
    got = {tuple(r) for r in insights.order_reconciliation(orders, items, payments).collect()}
    assert got == {(None, True, Decimal("6.50"), Decimal("3.00"), Decimal("-3.50")), (1, True, None, Decimal("0.00"), None)}


def test_audit_of_empty_tables_has_nine_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    empty = [df.limit(0) for df in (t.shop_customers, t.shop_orders, t.shop_order_items, t.shop_products, t.shop_payments)]
    got = insights.integrity_audit(*empty).collect()
    assert len({r.check_name for r in got}) == 9 and {(r.checked_rows, r.failed_rows) for r in got} == {(0, 0)}
