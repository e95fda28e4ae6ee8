"""Auction reports.

The raw auction table arrives as text.  ``typed`` casts base price, winning
bid and season to 32-bit integers; text that is not a plain integer
('Unsold', '1,150', null) becomes null instead of failing the job.  Seasons
are parameters; the null season or team forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import global_windows as gw
from tidewater.operators.relational import profile_table

COLUMNS = ["serial_no", "player", "country", "team", "base_price", "winning_bid", "season"]


def typed(raw: DataFrame, season: int | None = None) -> DataFrame:
    """Cast the numeric text columns to int and optionally keep one season."""
    out = raw.select("serial_no", "player", "country", "team",
                     *[F.col(c).try_cast("int").alias(c) for c in ("base_price", "winning_bid", "season")])
    return out if season is None else out.where(F.col("season") == F.lit(season))


def profile(raw: DataFrame) -> DataFrame:
    """Row count plus the column count, names and simple type names of the raw table."""
    return profile_table(raw)


def country_players(bids: DataFrame, season: int = 2023) -> DataFrame:
    """Players offered per country in one season (non-null player rows, not distinct)."""
    return typed(bids, season).groupBy("country").agg(F.count("player").alias("no_of_players"))


def bid_rank(bids: DataFrame) -> DataFrame:
    """Rank of every bid within its season, highest first, gaps after ties, null bids last."""
    ranked = gw.ranks(typed(bids), "winning_bid", partition_by=["season"], rank_col="bid_rank", dense_col=None)
    return ranked.select(*COLUMNS, F.col("bid_rank").cast("int"))


def season_dense_rank(bids: DataFrame, season: int = 2023) -> DataFrame:
    """Dense rank of the bids of one season, highest first, null bids after the lowest."""
    ranked = gw.ranks(typed(bids, season), "winning_bid", partition_by=["season"], rank_col="_r",
                      dense_col="dense_bid_rank")
    return ranked.select(*COLUMNS, F.col("dense_bid_rank").cast("int"))


def country_spend(bids: DataFrame, season: int = 2023) -> DataFrame:
    """Per country: average bid rounded half-up, player count and round(average x count).

    The total multiplies the rounded average by a count that includes unsold
    players, so it is deliberately not the sum of the bids.
    """
    # Whole cents from the exact sum and count: rounding an average would round twice.
    cents = F.expr("sign(_sum) * ((200 * abs(_sum) + _bids) div (2 * _bids))").cast("decimal(38,0)")
    return (typed(bids, season).groupBy("country")
            .agg(F.sum("winning_bid").alias("_sum"), F.count("winning_bid").alias("_bids"), F.count("player").alias("no_of_players"))
            .withColumn("_cents", F.when(F.col("_bids") > 0, cents))
            .select("country", (F.col("_cents") / 100).cast("double").alias("avg_winning_bid"), "no_of_players",
                    (F.col("_cents") * F.col("no_of_players") / 100).cast("double").alias("total_spend")))


def bid_premium(bids: DataFrame, season: int = 2023) -> DataFrame:
    """(bid - base) / base x 100 for one season; null when either is null or the base is 0."""
    premium = F.try_divide((F.col("winning_bid") - F.col("base_price")).cast("double"),
                           F.col("base_price").cast("double")) * F.lit(100.0)
    return (typed(bids, season).withColumn("premium_pct", premium)
            .orderBy(F.desc_nulls_last("premium_pct")))


def top_bids(bids: DataFrame) -> DataFrame:
    """Rows holding the highest bid of their season, ties included (max per season, then join)."""
    rows = typed(bids)
    best = rows.groupBy(F.col("season").alias("_season")).agg(F.max("winning_bid").alias("_best"))
    return (rows.join(best, F.col("season").eqNullSafe(F.col("_season")) & (F.col("winning_bid") == F.col("_best")))
            .select(*COLUMNS))


def player_cumulative(bids: DataFrame) -> DataFrame:
    """Running total of each player's bids, by season (null first) then serial number."""
    rows = typed(bids).select("serial_no", "player", "season", "winning_bid",
                              F.col("serial_no").try_cast("bigint").alias("_serial"))
    order = [F.asc_nulls_first("season"), F.asc_nulls_first("_serial"), F.asc("serial_no")]
    out = gw.prefix_sums(rows, order, {"cumulative_bid": "winning_bid"}, partition_by=["player"])
    return out.select("serial_no", "player", "season", "winning_bid", F.col("cumulative_bid").cast("bigint"))


def team_cumulative(bids: DataFrame) -> DataFrame:
    """Running spend of each team, one row at a time by season (null first) then serial number."""
    rows = typed(bids).select("serial_no", "team", "season", "winning_bid",
                              F.col("serial_no").try_cast("bigint").alias("_serial"))
    order = [F.asc_nulls_first("season"), F.asc_nulls_first("_serial"), F.asc("serial_no")]
    out = gw.prefix_sums(rows, order, {"cumulative_spend": "winning_bid"}, partition_by=["team"])
    return out.select("serial_no", "team", "season", "winning_bid", F.col("cumulative_spend").cast("bigint"))


def team_summary(bids: DataFrame, season: int = 2023) -> DataFrame:
    """Total spend and player count per team in one season (unsold players form the null team)."""
    return (typed(bids, season).groupBy("team")
            .agg(F.sum("winning_bid").cast("bigint").alias("total_spend"),
                 F.count("player").alias("no_of_players")))


def team_country_players(bids: DataFrame, season: int = 2023) -> DataFrame:
    """Players bought per (team, country) in one season, for the pairs that bought any.

    Pairs with no player are left out rather than filled with zeros, so the
    result grows with the bids, not with teams x countries.
    """
    return (typed(bids, season)
            .where(F.col("team").isNotNull() & F.col("country").isNotNull() & F.col("winning_bid").isNotNull())
            .groupBy("team", "country").agg(F.count(F.lit(1)).alias("players_bought")))
