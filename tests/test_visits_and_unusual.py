"""Visits and unusual transactions against SQL and small made-up cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import bank, lookups
from tidewater.plans.bank import unusual_transactions
from tidewater.plans.lookups import event_visits


@pytest.mark.parametrize("job,sql", [(lookups.event_visits, lookups.EVENT_VISITS_SQL), (bank.bank_unusual_transactions, bank.UNUSUAL_TRANSACTIONS_SQL)],
                         ids=["visits", "unusual"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    root = f"{data_root}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_a_visit_ends_after_more_than_the_gap(spark):
    at = lambda minutes, micro=0: dt.datetime(2024, 1, 1, 23, 0) + dt.timedelta(minutes=minutes, microseconds=micro)
    rows = [(1, at(0), 7, "view"), (2, at(30), 7, "purchase"), (2, at(30), 7, "purchase"), (3, at(30), 7, None), (4, at(60, 1), 7, "Purchase"), (5, at(80), 7, "purchase"),
            (6, at(0), 8, "view"), (7, None, 8, "view"), (8, at(0), None, "view")]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    assert {tuple(r) for r in event_visits(events).collect()} == {
        (7, 1, at(0), at(30), 3, 1), (7, 2, at(60, 1), at(80), 2, 1), (8, 1, at(0), at(0), 1, 0)}
    assert event_visits(events.limit(0)).count() == 0


def test_history_leaves_out_the_same_day_and_older_days(spark):
    rows = [(i, 1, "debit", 1.1, f"2024-01-{i:02d}") for i in (1, 2, 3)]
    rows += [(4, 1, "debit", 5.5, "2024-01-04"), (5, 1, "credit", 5.51, "2024-01-04"), (5, 1, "credit", 5.51, "2024-01-04"), (6, 1, None, float("nan"), "2024-01-03"),
             (7, 1, None, None, "2024-01-03"), (8, 1, "debit", 900.0, "2024-04-03"), (9, 2, "debit", 900.0, "2024-01-04"), (10, 1, "debit", 900.0, "?")]
    txns = spark.createDataFrame(rows, "txn_id long, customer_id long, transaction_type string, amount float, transaction_date string")
    got = [tuple(r) for r in unusual_transactions(txns).collect()]
    assert got == [(5, 1, dt.date(2024, 1, 4), Decimal("5.51"), 3, pytest.approx(1.1))]
