"""Relational operators whose semantics need more than one Spark call.

Single-call operations (select, where, join, union, distinct, groupBy.agg)
are written directly in the plans; what lives here adds a rule of its own:
order-preserving dedup, top-n per group with explicit tie-breaks, shares of
a total and first/last rows under an explicit order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import STORED_ORDER


def first_occurrence(df: DataFrame, keys: Sequence[str], order_col: str = STORED_ORDER) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col`` (e.g. the stored position).

    Implemented as ``min(struct(order, row))`` per key, an aggregate Spark
    combines map-side, so a key holding a third of all rows is reduced inside
    each task before anything is shuffled; a window would instead send every
    row of that key to one task.  Returns the original columns without the
    order column.
    """
    payload = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.min(F.struct(F.col(order_col), *[F.col(c) for c in payload])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(
        *[c for c in df.columns if c != order_col]
    )


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per group under a total order (ties must be broken by ``order``).

    ``row_number() <= n`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def share_of_total(counts: DataFrame, count_col: str, total: Column, out: str) -> DataFrame:
    """Add ``count * 100 / total`` where ``total`` is a scalar (e.g. ``df.agg(...).scalar()``).

    A scalar subquery is computed once and handed to every task, so the
    per-group table is never joined or shuffled for it.
    """
    return counts.withColumn(out, F.try_divide(F.col(count_col) * F.lit(100.0), total.cast("double")))


def last_rows(df: DataFrame, order: Sequence[Column], descending: Sequence[Column], n: int) -> DataFrame:
    """The last ``n`` rows under ``order``: a top-n under the reversed order, then re-sorted.

    ``descending`` must be ``order`` reversed.  The limit runs as a per-task
    top-n followed by one merge of at most ``n`` rows per task.
    """
    return df.orderBy(*descending).limit(n).orderBy(*order)


def single_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row without a join."""
    combined = None
    for frame in frames:
        combined = frame if combined is None else combined.unionByName(frame, allowMissingColumns=True)
    cols = []
    for frame in frames:
        cols.extend(frame.columns)
    return combined.agg(*[F.max(c).alias(c) for c in cols])


def profile_table(df: DataFrame) -> DataFrame:
    """One row: row count, column count, column names and simple type names, in table order.

    Only the row count needs a pass over the data; the rest comes from the schema.
    """
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
        F.array(*[F.lit(t) for t in types]).alias("column_types"))
