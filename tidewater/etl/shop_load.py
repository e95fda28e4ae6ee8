"""Loading the five raw shop tables into stored clean tables whose references all hold.

Copies are removed.  Rows that refer to nothing are set aside in one quarantine
table with their values and the reason.  A quarantined order takes its lines
and payments along.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.catalog import replace_table

TABLES = ("shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_payments")
QUARANTINE = "shop_quarantine"
# Table -> what its rows must refer to: (column, table).
REFERENCES = {
    "shop_orders": [("customer_id", "shop_customers")],
    "shop_order_items": [("order_id", "shop_orders"), ("product_id", "shop_products")],
    "shop_payments": [("order_id", "shop_orders")],
}


def _with_reason(rows: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``rows`` with ``_reason``: which references fail, null if none does."""
    failed: list[Column] = []
    for i, (column, known, name) in enumerate(references):
        ids = known.select(F.col(column).alias(f"_id{i}")).distinct()
        rows = rows.join(ids, F.col(column) == F.col(f"_id{i}"), "left")
        failed.append(F.when(F.col(f"_id{i}").isNull(), F.lit(f"unknown {column} in {name}")))
    reason = F.concat_ws("; ", *failed) if failed else F.lit("")
    return rows.withColumn("_reason", F.when(reason != "", reason)).drop(*[f"_id{i}" for i in range(len(references))])


def load_clean(raw: Mapping[str, DataFrame], location: str, prefix: str = "clean_") -> DataFrame:
    """Store ``clean_<table>`` for each raw table and ``clean_shop_quarantine``, and return the row counts of each table.

    Every run replaces what the stored tables show.  Parents are stored first:
    lines and payments are checked against the clean orders.
    """
    spark = next(iter(raw.values())).sparkSession
    clean: dict[str, DataFrame] = {}
    refused: DataFrame | None = None
    counts = []
    for table in ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "shop_payments"):
        rows = raw[table]
        judged = _with_reason(rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows")),
                              [(column, clean[parent], parent) for column, parent in REFERENCES.get(table, [])])
        stored = replace_table(judged, f"{prefix}{table}_judged", f"{location}/{table}_judged")
        kept = stored.where("_reason IS NULL").select(*rows.columns)
        clean[table] = replace_table(kept, f"{prefix}{table}", f"{location}/{table}")
        aside = stored.where("_reason IS NOT NULL").select(
            F.lit(table).alias("table_name"), F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"), F.col("_reason").alias("reason"))
        refused = aside if refused is None else refused.unionByName(aside)
        read, distinct, bad = stored.agg(F.sum("_rows"), F.count("*"), F.count("_reason")).first()
        counts.append((table, read or 0, (read or 0) - distinct, bad, distinct - bad))
    replace_table(refused, f"{prefix}{QUARANTINE}", f"{location}/{QUARANTINE}")
    return spark.createDataFrame(counts, "table_name string, read_rows long, copies_removed long, quarantined_rows long, kept_rows long")
