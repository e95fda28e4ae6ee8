"""Bank jobs and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import bank
from tidewater.sources.tables import Tables


def _both(spark, root):
    t = Tables(spark, root)
    return t.bank_customers, t.bank_transactions


def bank_activity_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Locations with the fewest and the most transactions of known customers."""
    return bank.activity_extremes(*_both(spark, root))


ACTIVITY_EXTREMES_SQL = """
WITH loc AS (SELECT c.location, COUNT(*) AS no_of_transactions FROM bank_transactions t
             JOIN bank_customers c ON t.customer_id = c.cust_id GROUP BY c.location)
SELECT location, no_of_transactions, 'fewest' AS extreme FROM loc
WHERE no_of_transactions = (SELECT MIN(no_of_transactions) FROM loc)
UNION ALL
SELECT location, no_of_transactions, 'most' AS extreme FROM loc
WHERE no_of_transactions = (SELECT MAX(no_of_transactions) FROM loc)
"""


def bank_credit_debit_gap(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Credit and debit totals and their gap per location; the k largest gaps."""
    return bank.credit_debit_gap(*_both(spark, root), k)


CREDIT_DEBIT_GAP_SQL = """
SELECT location, credit_total, debit_total, ABS(credit_total - debit_total) AS gap FROM (
  SELECT c.location,
         SUM(CASE WHEN t.transaction_type = 'credit' THEN COALESCE(t.amount::DOUBLE, 0) ELSE 0 END) AS credit_total,
         SUM(CASE WHEN t.transaction_type = 'debit' THEN COALESCE(t.amount::DOUBLE, 0) ELSE 0 END) AS debit_total
  FROM bank_transactions t JOIN bank_customers c ON t.customer_id = c.cust_id GROUP BY c.location)
ORDER BY gap DESC, location ASC NULLS LAST LIMIT 1
"""


def bank_top_spender(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k known customers with the largest debit totals."""
    return bank.top_spender(*_both(spark, root), k)


TOP_SPENDER_SQL = """
SELECT c.cust_id, c.name, SUM(t.amount::DOUBLE) AS total_debit
FROM bank_transactions t JOIN bank_customers c ON t.customer_id = c.cust_id
WHERE t.transaction_type = 'debit' GROUP BY c.cust_id, c.name
ORDER BY total_debit DESC NULLS LAST, c.cust_id LIMIT 1
"""


def bank_orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of customers missing from the customer table."""
    return bank.orphan_transactions(*_both(spark, root))


ORPHAN_TRANSACTIONS_SQL = """
SELECT * FROM bank_transactions t WHERE NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.cust_id = t.customer_id)
"""


def bank_idle_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers without any transaction."""
    return bank.idle_customers(*_both(spark, root))


IDLE_CUSTOMERS_SQL = """
SELECT * FROM bank_customers c WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.customer_id = c.cust_id)
"""


def bank_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with at least one transaction, each once."""
    return bank.active_customers(*_both(spark, root))


ACTIVE_CUSTOMERS_SQL = """
SELECT * FROM bank_customers c WHERE EXISTS (SELECT 1 FROM bank_transactions t WHERE t.customer_id = c.cust_id)
"""


def bank_customer_txn_full(spark: SparkSession, root: str) -> DataFrame:
    """Customers and transactions matched on the customer id, unmatched rows kept on both sides."""
    return bank.customer_txn_full(*_both(spark, root))


CUSTOMER_TXN_FULL_SQL = """
SELECT c.cust_id, c.name, c.location, t.txn_id, t.customer_id, t.transaction_type, t.amount
FROM bank_customers c FULL OUTER JOIN bank_transactions t ON c.cust_id = t.customer_id
"""


def bank_latest_transactions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n latest transactions by (date, id), in ascending order."""
    return bank.latest_transactions(Tables(spark, root).bank_transactions, n)


LATEST_TRANSACTIONS_SQL = """
SELECT * FROM (SELECT * FROM bank_transactions ORDER BY transaction_date DESC, txn_id DESC LIMIT 10)
ORDER BY transaction_date, txn_id
"""


def bank_txn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Amount of each customer's previous and next transaction."""
    return bank.txn_neighbours(Tables(spark, root).bank_transactions)


TXN_NEIGHBOURS_SQL = """
SELECT txn_id, customer_id, transaction_date, amount,
       LAG(amount) OVER w AS prev_amount, LEAD(amount) OVER w AS next_amount
FROM bank_transactions WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, txn_id)
"""


def bank_monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    """Credit minus debit of each known customer in each calendar month."""
    t = Tables(spark, root)
    return bank.monthly_balance(t.bank_customers, t.bank_transactions)


MONTHLY_BALANCE_SQL = """
SELECT c.cust_id, CAST(year(try_cast(transaction_date AS DATE)) AS INT) AS year,
       CAST(month(try_cast(transaction_date AS DATE)) AS INT) AS month,
       sum(CASE transaction_type WHEN 'credit' THEN 1 ELSE -1 END * coalesce(CAST(amount AS DOUBLE), 0)) AS balance
FROM bank_transactions t JOIN bank_customers c ON t.customer_id = c.cust_id
WHERE transaction_type IN ('credit', 'debit') GROUP BY ALL
"""


def bank_unusual_transactions(spark: SparkSession, root: str, days: int = 90, factor: int = 5, min_history: int = 3) -> DataFrame:
    """Transactions far above what the customer usually moved in the days before."""
    return bank.unusual_transactions(Tables(spark, root).bank_transactions, days, factor, min_history)


UNUSUAL_TRANSACTIONS_SQL = """
WITH rows AS (
  SELECT DISTINCT txn_id, customer_id, TRY_CAST(transaction_date AS DATE) AS day,
         CAST(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(30,12)) AS DECIMAL(30,2)) AS amount
  FROM bank_transactions WHERE TRY_CAST(transaction_date AS DATE) IS NOT NULL AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(30,12)) IS NOT NULL)
SELECT a.txn_id, a.customer_id, a.day AS transaction_date, CAST(a.amount AS DECIMAL(38,2)) AS amount, COUNT(*) AS history_count,
       CAST(SUM(b.amount) AS DOUBLE) / COUNT(*) AS usual_amount
FROM rows a JOIN rows b ON a.customer_id = b.customer_id AND b.day BETWEEN a.day - 90 AND a.day - 1
GROUP BY ALL HAVING COUNT(*) >= 3 AND a.amount * COUNT(*) > 5 * SUM(b.amount)
"""
