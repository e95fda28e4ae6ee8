"""Bank reports against their SQL statements."""

from __future__ import annotations

import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import bank

CASES = [
    (bank.bank_activity_extremes, bank.ACTIVITY_EXTREMES_SQL),
    (bank.bank_credit_debit_gap, bank.CREDIT_DEBIT_GAP_SQL),
    (bank.bank_top_spender, bank.TOP_SPENDER_SQL),
    (bank.bank_orphan_transactions, bank.ORPHAN_TRANSACTIONS_SQL),
    (bank.bank_idle_customers, bank.IDLE_CUSTOMERS_SQL),
    (bank.bank_active_customers, bank.ACTIVE_CUSTOMERS_SQL),
    (bank.bank_customer_txn_full, bank.CUSTOMER_TXN_FULL_SQL),
    (bank.bank_latest_transactions, bank.LATEST_TRANSACTIONS_SQL),
    (bank.bank_txn_neighbours, bank.TXN_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bank_job_matches_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_active_and_idle_split_the_customers(spark, sf001):
    active = bank.bank_active_customers(spark, sf001)
    idle = bank.bank_idle_customers(spark, sf001)
    from tidewater.sources.tables import read_table
    customers = read_table(spark, sf001, "bank_customers")
    assert active.count() + idle.count() == customers.count()
    assert active.unionByName(idle).exceptAll(customers).count() == 0
