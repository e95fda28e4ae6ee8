"""Windows computed over range buckets instead of whole partitions.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one
task, and ``Window.partitionBy(g)`` moves every row of a group into one
task, so a group holding a third of the table becomes a third of the job in
one task.  The operators here give the same results with the work spread
over B range buckets:

1. range-partition by (group keys, order keys) into B buckets; equal keys
   always share a bucket and buckets follow the key order;
2. compute the window inside each (bucket, group) piece;
3. add offsets (counts, sums, edge values) from a small summary with one row
   per (bucket, group) piece, ordered by bucket within each group.

Ranks and RANGE-frame running totals are computed on the distinct
(group, value) pairs first, one pre-aggregated row each, so a value that
repeats a million times costs one row.

B is the session setting ``tidewater.window.buckets`` when present, else
``spark.sql.shuffle.partitions``.  Each bucket is one task of the local
window, so B should grow with the data: about input size / 256 MB.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import money
from tidewater.session import scratch_root

BUCKET = "_bucket"


def _bucket_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    value = conf.get("tidewater.window.buckets", None) or conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def _range_buckets(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                   buckets: int | None) -> DataFrame:
    """Range-partition by (groups, order) and tag each row with its ordered bucket number.

    Spark draws the range bounds from a sample each time the exchange runs,
    and the rows are read twice (local windows and the bucket summary), so
    the tagged rows are checkpointed to the shared checkpoint folder: both
    reads then see one bucket assignment, and a lost executor re-reads the
    checkpoint instead of re-drawing the bounds.
    """
    n = buckets or _bucket_count(df)
    keys = [F.asc_nulls_first(g) for g in groups] + list(order)
    scratch_root(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


GROUP = "_group"


def _with_group(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the group key as one struct column.

    Struct equality treats null fields as equal, so a null group is a group
    of its own, and windows, aggregates and joins keyed on (bucket, group)
    share one hash partitioning: the join back of a summary then reuses the
    window's shuffle instead of moving the rows again.
    """
    return df.withColumn(GROUP, F.struct(*[F.col(g) for g in groups])) if groups else df


def _attach(rows: DataFrame, summary: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Join the per-(bucket, group) summary back to the rows.

    Without groups the summary has at most B rows, a proven bound, so it is
    broadcast; with groups its size follows the group count, so it is joined
    on (bucket, group), the key the rows are already partitioned by.
    """
    if not groups:
        return rows.join(F.broadcast(summary), BUCKET)
    return rows.join(summary, [BUCKET, GROUP])


def prefix_sums(df: DataFrame, order: Sequence[Column], sums: Mapping[str, str],
                partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums (out name -> column) along ``order`` within each group.

    Rows advance one at a time (a ROWS frame); give an order without ties for
    a deterministic result.  A running sum over only null values is null.
    """
    groups = list(partition_by)
    ranged = _with_group(_range_buckets(df, groups, order, buckets), groups)
    piece = [BUCKET, GROUP] if groups else [BUCKET]
    totals = ranged.groupBy(*piece).agg(
        *[F.sum(c).alias(f"_t_{o}") for o, c in sums.items()],
        *[F.count(c).alias(f"_n_{o}") for o, c in sums.items()])
    before = Window.partitionBy(*piece[1:]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*piece,
                            *[F.sum(f"_t_{o}").over(before).alias(f"_off_{o}") for o in sums],
                            *[F.sum(f"_n_{o}").over(before).alias(f"_offn_{o}") for o in sums])
    local = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select("*", *[F.sum(c).over(local).alias(f"_loc_{o}") for o, c in sums.items()],
                           *[F.count(c).over(local).alias(f"_locn_{o}") for o, c in sums.items()])
    joined = _attach(within, offsets, groups)
    out = {}
    for o in sums:
        seen = F.coalesce(F.col(f"_offn_{o}"), F.lit(0)) + F.col(f"_locn_{o}")
        total = F.coalesce(F.col(f"_off_{o}"), F.lit(0)) + F.coalesce(F.col(f"_loc_{o}"), F.lit(0))
        out[o] = F.when(seen > 0, total)
    helper = [c for c in joined.columns if c.startswith("_off") or c.startswith("_loc")]
    return joined.withColumns(out).drop(*piece, *helper)


def row_numbers(df: DataFrame, order: Sequence[Column], out: str = "row_no",
                partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """1, 2, ... along ``order`` within each group (whole table when no group).

    Include a unique tie-break in ``order``.  The bucketed rows are sorted
    inside their bucket before the checkpoint, so a row's place in its
    bucket is its position in the stored partition
    (``monotonically_increasing_id``, exact on checkpointed data); the row
    number is that place relative to its group's first row in the bucket,
    plus the group's rows in earlier buckets.  No window and no second
    shuffle of the rows is needed.
    """
    groups = list(partition_by)
    n = buckets or _bucket_count(df)
    keys = [F.asc_nulls_first(g) for g in groups] + list(order)
    scratch_root(df.sparkSession)
    placed = _with_group(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn(BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
        .withColumn("_pos", F.monotonically_increasing_id()), groups)
    piece = [BUCKET, GROUP] if groups else [BUCKET]
    pieces = placed.groupBy(*piece).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*piece[1:]).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*piece, "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"))
    joined = _attach(placed, offsets, groups)
    number = (F.col("_earlier") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn(out, number).drop(*piece, "_pos", "_first", "_earlier")


def _sort(key: str, descending: bool, nulls_last: bool) -> Column:
    if descending:
        return F.desc_nulls_last(key) if nulls_last else F.desc_nulls_first(key)
    return F.asc_nulls_last(key) if nulls_last else F.asc_nulls_first(key)


def _join_on_keys(rows: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key results back to the rows; null keys match each other."""
    renamed = per_key.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                             *[c for c in per_key.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = rows[k].eqNullSafe(renamed[f"_k{i}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond).drop(*[f"_k{i}" for i in range(len(keys))])


def ranks(df: DataFrame, key: str, partition_by: Sequence[str] = (), descending: bool = True,
          nulls_last: bool = True, rank_col: str = "rank", dense_col: str | None = "dense_rank",
          buckets: int | None = None) -> DataFrame:
    """Rank (gaps after ties) and dense rank by ``key`` within each group.

    rank = 1 + rows of the group ordered before the value; dense rank = 1 +
    distinct values before it.  Null values tie with each other.
    """
    groups = list(partition_by)
    values = (df.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_one", F.lit(1)))
    ranked = prefix_sums(values, [_sort(key, descending, nulls_last)],
                         {"_cum_rows": "_rows", "_cum_values": "_one"}, groups, buckets)
    cols = [*groups, key, (F.col("_cum_rows") - F.col("_rows") + 1).cast("bigint").alias(rank_col)]
    if dense_col:
        cols.append(F.col("_cum_values").cast("bigint").alias(dense_col))
    return _join_on_keys(df, ranked.select(*cols), [*groups, key])


def running_totals_by_key(df: DataFrame, key: str, value: str, total_col: str = "running_total",
                          avg_col: str | None = "running_avg", partition_by: Sequence[str] = (),
                          exact_money: bool = False, total_type: str | None = None,
                          buckets: int | None = None) -> DataFrame:
    """Running sum (and mean) of ``value`` over the group's rows whose ``key`` is <= this row's.

    A RANGE frame: rows with equal keys share values and null keys come
    first.  Null while no non-null value is included.
    """
    groups = list(partition_by)
    amount = money(value) if exact_money else F.col(value)
    per_key = df.groupBy(*groups, key).agg(F.sum(amount).alias("_sum"), F.count(value).alias("_cnt"))
    running = prefix_sums(per_key, [F.asc_nulls_first(key)], {"_run_sum": "_sum", "_run_cnt": "_cnt"},
                          groups, buckets)
    has = F.col("_run_cnt") > 0
    total = F.col("_run_sum")
    if exact_money:
        total = total.cast("double")
    elif total_type:
        total = total.cast(total_type)
    cols = [*groups, key, F.when(has, total).alias(total_col)]
    if avg_col:
        mean = F.col("_run_sum") / F.col("_run_cnt")
        cols.append(F.when(has, mean.cast("double")).alias(avg_col))
    return _join_on_keys(df, running.select(*cols), [*groups, key])


def lag_lead(df: DataFrame, order_keys: Sequence[str], value: str, prev_col: str = "prev",
             next_col: str = "next", partition_by: Sequence[str] = (),
             buckets: int | None = None) -> DataFrame:
    """Previous and next ``value`` along ascending ``order_keys`` within each group.

    Inside a bucket this is lag/lead; the first row of a (bucket, group)
    piece takes the last value of the group's previous piece, the last row
    the first value of its next piece.
    """
    groups = list(partition_by)
    order = [F.asc_nulls_first(k) for k in order_keys]
    ranged = _with_group(_range_buckets(df, groups, order, buckets), groups)
    piece = [BUCKET, GROUP] if groups else [BUCKET]
    sort_key = F.struct(*[F.col(k) for k in order_keys])
    edges = ranged.groupBy(*piece).agg(F.min_by(value, sort_key).alias("_first"),
                                       F.max_by(value, sort_key).alias("_last"),
                                       F.count(F.lit(1)).alias("_size"))
    across = Window.partitionBy(*piece[1:]).orderBy(BUCKET)
    edges = edges.select(*piece, "_size", F.lag("_last").over(across).alias("_prev_edge"),
                         F.lead("_first").over(across).alias("_next_edge"))
    local = Window.partitionBy(*piece).orderBy(*order)
    within = ranged.withColumns({"_pos": F.row_number().over(local),
                                 "_lag": F.lag(value).over(local),
                                 "_lead": F.lead(value).over(local)})
    return (_attach(within, edges, groups)
            .withColumns({prev_col: F.when(F.col("_pos") == 1, F.col("_prev_edge")).otherwise(F.col("_lag")),
                          next_col: F.when(F.col("_pos") == F.col("_size"), F.col("_next_edge"))
                          .otherwise(F.col("_lead"))})
            .drop(*piece, "_pos", "_lag", "_lead", "_size", "_prev_edge", "_next_edge"))
