"""How likely each retail customer is to buy again in the coming month, learnt from all earlier months.

Every customer is looked at once for each month since the first purchase: what
was known at its end, and whether a purchase followed in the next month.  The
last month of the table has no next month yet; it is the one to predict.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.retail import purchase_date

FEATURES = ["months_since_purchase", "months_as_customer", "active_share", "recent_purchases", "log_purchases", "log_spend"]


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per customer and month since the first purchase: ``FEATURES`` at its end and ``bought_next`` (0 or 1, null in the last month).

    Purchases are summed per month first, so a customer has no more rows than
    there are months.  Purchases without a readable date are left out; one without an amount still counts.
    """
    day = purchase_date()
    months = (sales.select("customer_reference_id", (12 * F.year(day) + F.month(day)).alias("month"), "purchase_amount_usd")
              .where("customer_reference_id IS NOT NULL AND month IS NOT NULL").groupBy("customer_reference_id", "month")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("purchase_amount_usd"), F.lit(0.0)).alias("spend")))
    last = months.agg(F.max("month")).scalar()
    customer = Window.partitionBy("customer_reference_id").orderBy("month")
    until = F.coalesce(F.lead("month").over(customer) - 1, last)  # quiet months after a purchase, up to the next one
    every = months.withColumn("until", until).select(
        "customer_reference_id", F.explode(F.sequence("month", "until")).alias("at"), "month", "n", "spend")
    bought = F.col("at") == F.col("month")
    every = every.select("customer_reference_id", F.col("at").alias("month"), (F.col("at") - F.col("month")).alias("months_since_purchase"),
                         F.when(bought, F.col("n")).otherwise(0).alias("n"), F.when(bought, F.col("spend")).otherwise(0.0).alias("spend"))
    so_far = customer.rowsBetween(Window.unboundedPreceding, 0)
    return every.select(
        "customer_reference_id", "month", "months_since_purchase",
        F.row_number().over(customer).alias("months_as_customer"),
        (F.sum(F.signum("n")).over(so_far) / F.row_number().over(customer)).alias("active_share"),
        F.sum("n").over(customer.rowsBetween(-2, 0)).alias("recent_purchases"),
        F.log1p(F.sum("n").over(so_far)).alias("log_purchases"),
        F.log1p(F.greatest(F.sum("spend").over(so_far), F.lit(0.0))).alias("log_spend"),
        F.signum(F.lead("n").over(customer)).alias("bought_next"))


def repurchase_model(sales: DataFrame) -> DataFrame:
    """``customer_reference_id``, ``months_since_purchase``, ``recent_purchases`` (three months) and ``probability`` of each customer.

    A logistic regression learns from all earlier months.  With one month of
    history there is nothing to learn and the probability is null; if all or
    no customers always came back, it is 1 or 0.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(customer_months(sales))
    known, coming = rows.where("bought_next IS NOT NULL"), rows.where("bought_next IS NULL")
    share = known.agg(F.avg("bought_next")).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = coming.withColumn("chance", F.lit(share).cast("double"))
    else:
        model = LogisticRegression(labelCol="bought_next", regParam=1e-4).fit(known)
        scored = model.transform(coming).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("customer_reference_id", "months_since_purchase", "recent_purchases", F.col("chance").alias("probability"))
