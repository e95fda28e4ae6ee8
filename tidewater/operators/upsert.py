"""Type 1 upserts (slowly changing dimension, type 1) on Parquet tables.

Semantics follow SQL MERGE with an unconditional update and insert:

* a target row whose key equals a source row's key takes the source's
  values for the updated columns, a null overwriting a value;
* source rows with a null key or a key matching no target row are added,
  every one of them;
* target rows without a match stay unchanged;
* several source rows matching one target row is an error, raised before
  anything is written.

The merge is a left join of the target to the source (at most one source row
per key, so the join never multiplies target rows) plus the unmatched source
rows.  ``etl.batches`` applies it to stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousUpsertError(ValueError):
    """Several source rows match the same target row."""


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-null source key occurs twice and matches a target row."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    repeated = (source.where(non_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))
    clash = repeated.join(target.select(*keys).distinct(), list(keys), "left_semi")
    found = clash.limit(1).collect()
    if found:
        raise AmbiguousUpsertError(f"several source rows match the target row with key {found[0].asDict()}")


def map_source(source: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to target names (target name -> source column)."""
    return source.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], precheck: bool = False) -> DataFrame:
    """The upserted table (same columns as ``target``).

    ``source`` holds the keys and the columns to update; target columns it
    lacks are kept on updated rows and null on inserted rows.

    The source is reduced to one row per non-null key together with the
    number of rows that key had.  A target row meeting a key with two or
    more source rows raises an error while the result is computed, so a
    write of the result fails and the stored table keeps its old version;
    no separate pass over the target is needed.  The check sits in the first
    key column, which every write of the table produces; a query that drops
    that column skips it, so use ``precheck`` there.  ``precheck`` runs that test
    as its own job first and raises ``AmbiguousUpsertError``.
    """
    keys = list(keys)
    if precheck:
        check_single_match(target, source, keys)
    updates = [c for c in source.columns if c not in keys]
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    by_key = source.where(non_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_src_rows"), *[F.first(c).alias(f"_sv_{c}") for c in updates])
    src = by_key.select(*[F.col(k).alias(f"_sk_{k}") for k in keys], "_src_rows", *[f"_sv_{c}" for c in updates])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_sk_{k}")
        cond = c if cond is None else cond & c
    joined = target.join(src, cond, "left")
    matched = F.col("_src_rows").isNotNull()
    clash = F.raise_error(F.concat(F.lit("several source rows match the target row with key "),
                                   F.to_json(F.struct(*[F.col(k) for k in keys]))))

    def output(c: str):
        if c == keys[0]:
            return F.when(F.col("_src_rows") > 1, clash).otherwise(F.col(c)).alias(c)
        if c in updates:
            return F.when(matched, F.col(f"_sv_{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    kept_or_updated = joined.select(*[output(c) for c in target.columns])
    target_keys = target.select(*[F.col(k).alias(f"_tk_{k}") for k in keys]).distinct()
    tcond = None
    for k in keys:
        c = F.col(k) == F.col(f"_tk_{k}")
        tcond = c if tcond is None else tcond & c
    # A null key matches nothing, so such rows are added without a join.
    new_rows = source.where(non_null).join(target_keys, tcond, "left_anti").union(source.where(~non_null))
    types = dict(target.dtypes)
    inserted = new_rows.select(*[
        F.col(c).cast(types[c]).alias(c) if c in source.columns else F.lit(None).cast(types[c]).alias(c)
        for c in target.columns])
    return kept_or_updated.unionByName(inserted)


def key_buckets(spark) -> int:
    """Bucket count of stored upsert tables: ``tidewater.upsert.buckets``, else the shuffle partition count."""
    value = spark.conf.get("tidewater.upsert.buckets", None) or spark.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(value))
