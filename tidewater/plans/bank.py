"""Bank customer and transaction reports.

Transactions are matched to customers on ``customer_id = cust_id``; the
customer table has one row per id, so per-customer sums and counts are
computed on the transactions first and joined afterwards.  A customer with
a third of all transactions then costs one pre-aggregated row in the join.
Transaction types are compared exactly: only 'credit' and 'debit' count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import global_windows as gw
from tidewater.operators.relational import last_rows

TXN_COLUMNS = ["txn_id", "customer_id", "transaction_type", "amount", "transaction_date"]


def _known(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("cust_id").isNotNull())


def activity_extremes(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Locations with the fewest and the most matched transactions, ties included."""
    per_customer = txns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_location = (_known(customers).join(per_customer, F.col("cust_id") == F.col("customer_id"))
                    .groupBy("location").agg(F.sum("_n").cast("bigint").alias("no_of_transactions")))
    low = per_location.agg(F.min("no_of_transactions")).scalar()
    high = per_location.agg(F.max("no_of_transactions")).scalar()
    fewest = per_location.where(F.col("no_of_transactions") == low).withColumn("extreme", F.lit("fewest"))
    most = per_location.where(F.col("no_of_transactions") == high).withColumn("extreme", F.lit("most"))
    return fewest.unionByName(most)


def credit_debit_gap(customers: DataFrame, txns: DataFrame, k: int = 1) -> DataFrame:
    """Credit and debit totals and their absolute gap per location; the k largest gaps."""
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    per_customer = txns.groupBy("customer_id").agg(
        F.sum(F.when(F.col("transaction_type") == "credit", amount).otherwise(0.0)).alias("_c"),
        F.sum(F.when(F.col("transaction_type") == "debit", amount).otherwise(0.0)).alias("_d"))
    return (_known(customers).join(per_customer, F.col("cust_id") == F.col("customer_id"))
            .groupBy("location").agg(F.sum("_c").alias("credit_total"), F.sum("_d").alias("debit_total"))
            .withColumn("gap", F.abs(F.col("credit_total") - F.col("debit_total")))
            .orderBy(F.desc("gap"), F.asc_nulls_last("location"))
            .limit(k))


def top_spender(customers: DataFrame, txns: DataFrame, k: int = 1) -> DataFrame:
    """The k known customers with the largest debit total (ties by id)."""
    debits = (txns.where(F.col("transaction_type") == "debit")
              .groupBy("customer_id").agg(F.sum(F.col("amount").cast("double")).alias("_debit")))
    return (_known(customers).join(debits, F.col("cust_id") == F.col("customer_id"))
            .groupBy("cust_id", "name").agg(F.sum("_debit").alias("total_debit"))
            .orderBy(F.desc_nulls_last("total_debit"), F.asc("cust_id"))
            .limit(k))


def orphan_transactions(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions whose customer id is not in the customer table (repeats kept)."""
    ids = customers.select(F.col("cust_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return txns.join(ids, F.col("customer_id") == F.col("_id"), "left_anti")


def _txn_customer_ids(txns: DataFrame) -> DataFrame:
    # distinct() is combined map-side, so a customer with many transactions
    # sends one row per task into the shuffle.
    return txns.select(F.col("customer_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()


def idle_customers(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers with no transaction."""
    return customers.join(_txn_customer_ids(txns), F.col("cust_id") == F.col("_id"), "left_anti")


def active_customers(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers with at least one transaction, each once (a semi join never multiplies)."""
    return customers.join(_txn_customer_ids(txns), F.col("cust_id") == F.col("_id"), "left_semi")


def customer_txn_full(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Full outer match of customers and transactions on the customer id.

    Written as (transactions left-joined to customers) plus (customers with
    no transaction): a left join lets adaptive execution split a hot
    customer's transactions over several tasks, which a full outer join
    cannot.
    """
    c = customers.select("cust_id", "name", "location")
    t = txns.select("txn_id", "customer_id", "transaction_type", "amount")
    matched = t.join(c, F.col("customer_id") == F.col("cust_id"), "left")
    idle = (c.join(_txn_customer_ids(txns), F.col("cust_id") == F.col("_id"), "left_anti")
            .select("cust_id", "name", "location",
                    F.lit(None).cast("bigint").alias("txn_id"), F.lit(None).cast("bigint").alias("customer_id"),
                    F.lit(None).cast("string").alias("transaction_type"), F.lit(None).cast("float").alias("amount")))
    cols = ["cust_id", "name", "location", "txn_id", "customer_id", "transaction_type", "amount"]
    return matched.select(*cols).unionByName(idle.select(*cols))


def latest_transactions(txns: DataFrame, n: int = 10) -> DataFrame:
    """The last n transactions by (date, id), returned in ascending order."""
    return last_rows(txns, [F.asc("transaction_date"), F.asc("txn_id")],
                     [F.desc("transaction_date"), F.desc("txn_id")], n)


def txn_neighbours(txns: DataFrame) -> DataFrame:
    """Amount of the same customer's previous and next transaction by (date, id)."""
    rows = txns.select("txn_id", "customer_id", "transaction_date", "amount")
    return gw.lag_lead(rows, ["transaction_date", "txn_id"], "amount", "prev_amount", "next_amount",
                       partition_by=["customer_id"])


def monthly_balance(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Credit minus debit of each known customer and calendar month; unreadable dates form one group per customer.

    Transactions are summed per customer and month before they meet the customers.
    """
    day = F.try_to_date("transaction_date", "yyyy-MM-dd")
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    sums = (transactions.where(F.col("transaction_type").isin("credit", "debit"))
            .groupBy(F.col("customer_id").alias("cust_id"), F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(F.sum(F.when(F.col("transaction_type") == "credit", amount).otherwise(-amount)).alias("balance")))
    return sums.join(customers.select("cust_id"), "cust_id").select("cust_id", "year", "month", "balance")


def unusual_transactions(txns: DataFrame, days: int = 90, factor: int = 5, min_history: int = 3) -> DataFrame:
    """Transactions of more than ``factor`` times the customer's mean amount over the ``days`` days before.

    Amounts are exact cents.  A customer's days are summed first, and the
    window runs over these sums: however many transactions a customer has,
    there are only as many rows as days.
    """
    text = F.col("amount").cast("string")  # the shortest decimal form; 'NaN' and 'Infinity' are no decimals
    rows = (txns.dropDuplicates(["txn_id"])
            .select("txn_id", "customer_id", F.try_to_date("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
                    F.round(text.try_cast("decimal(38,12)"), 2).cast("decimal(38,2)").alias("amount"))
            .where("transaction_date IS NOT NULL AND amount IS NOT NULL"))
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    history = (rows.groupBy("customer_id", "transaction_date").agg(F.sum("amount").alias("_sum"), F.count("*").alias("_count"))
               .select(F.col("customer_id").alias("_customer"), F.col("transaction_date").alias("_day"),
                       F.sum("_sum").over(before).alias("_usual"), F.sum("_count").over(before).alias("history_count"))
               .where(F.col("history_count") >= min_history))
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("transaction_date") == F.col("_day"))
    return (rows.join(history, same_day).where(F.col("amount") * F.col("history_count") > F.lit(factor) * F.col("_usual"))
            .select("txn_id", "customer_id", "transaction_date", "amount", "history_count",
                    (F.col("_usual").cast("double") / F.col("history_count")).alias("usual_amount")))
