"""Auction jobs and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import auction
from tidewater.session import scratch_root
from tidewater.sources.catalog import replace_table
from tidewater.sources.tables import Tables


def _bids(spark, root):
    return Tables(spark, root).auction_bids


TYPED_SQL = """
SELECT serial_no, player, country, team, TRY_CAST(TRIM(base_price) AS INTEGER) AS base_price,
       TRY_CAST(TRIM(winning_bid) AS INTEGER) AS winning_bid, TRY_CAST(TRIM(season) AS INTEGER) AS season
FROM auction_bids
"""


def auction_typed_load(spark: SparkSession, root: str, season: int | None = None,
                       table: str = "auction_bids_typed", location: str | None = None) -> DataFrame:
    """Cast the text columns, optionally keep one season and write the typed table (replacing it)."""
    where = location or f"{scratch_root(spark).rstrip('/')}/tables/{table}"
    return replace_table(auction.typed(_bids(spark, root), season), table, where)


def auction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count, names and types of the raw auction table."""
    return auction.profile(_bids(spark, root))


def auction_country_players(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """Players offered per country in one season."""
    return auction.country_players(_bids(spark, root), season)


COUNTRY_PLAYERS_SQL = f"""
SELECT country, COUNT(player) AS no_of_players FROM ({TYPED_SQL}) WHERE season = 2023 GROUP BY country
"""


def auction_bid_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every bid within its season, highest first, gaps after ties."""
    return auction.bid_rank(_bids(spark, root))


BID_RANK_SQL = f"""
SELECT *, RANK() OVER (PARTITION BY season ORDER BY winning_bid DESC NULLS LAST)::INT AS bid_rank
FROM ({TYPED_SQL})
"""


def auction_season_dense_rank(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """Dense rank of the bids of one season."""
    return auction.season_dense_rank(_bids(spark, root), season)


SEASON_DENSE_RANK_SQL = f"""
SELECT *, DENSE_RANK() OVER (ORDER BY winning_bid DESC NULLS LAST)::INT AS dense_bid_rank
FROM ({TYPED_SQL}) WHERE season = 2023
"""


def auction_country_spend(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """Rounded average bid, player count and their rounded product per country."""
    return auction.country_spend(_bids(spark, root), season)


COUNTRY_SPEND_SQL = f"""
SELECT country, a::DOUBLE AS avg_winning_bid, n AS no_of_players, ROUND(a * n, 2)::DOUBLE AS total_spend
FROM (SELECT country, ROUND(AVG(winning_bid)::DECIMAL(30,6), 2) AS a, COUNT(player) AS n
      FROM ({TYPED_SQL}) WHERE season = 2023 GROUP BY country)
"""


def auction_bid_premium(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """How far each bid of one season went above its base price, in percent."""
    return auction.bid_premium(_bids(spark, root), season)


BID_PREMIUM_SQL = f"""
SELECT *, CASE WHEN base_price = 0 THEN NULL
               ELSE (winning_bid - base_price)::DOUBLE / base_price::DOUBLE * 100.0 END AS premium_pct
FROM ({TYPED_SQL}) WHERE season = 2023
"""


def auction_top_bids(spark: SparkSession, root: str) -> DataFrame:
    """The highest bid of every season, ties included."""
    return auction.top_bids(_bids(spark, root))


TOP_BIDS_SQL = f"""
SELECT t.* FROM ({TYPED_SQL}) t JOIN (SELECT season, MAX(winning_bid) AS m FROM ({TYPED_SQL}) GROUP BY season) b
ON t.season IS NOT DISTINCT FROM b.season AND t.winning_bid = b.m
"""


def auction_player_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each player's bids over the seasons."""
    return auction.player_cumulative(_bids(spark, root))


PLAYER_CUMULATIVE_SQL = f"""
SELECT serial_no, player, season, winning_bid,
       SUM(winning_bid) OVER (PARTITION BY player ORDER BY season ASC NULLS FIRST, TRY_CAST(serial_no AS BIGINT)
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_bid
FROM ({TYPED_SQL})
"""


def auction_team_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Running spend of each team, one row per bid."""
    return auction.team_cumulative(_bids(spark, root))


TEAM_CUMULATIVE_SQL = f"""
SELECT serial_no, team, season, winning_bid,
       SUM(winning_bid) OVER (PARTITION BY team ORDER BY season ASC NULLS FIRST, TRY_CAST(serial_no AS BIGINT)
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_spend
FROM ({TYPED_SQL})
"""


def auction_team_summary(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """Total spend and player count per team in one season."""
    return auction.team_summary(_bids(spark, root), season)


TEAM_SUMMARY_SQL = f"""
SELECT team, SUM(winning_bid)::BIGINT AS total_spend, COUNT(player) AS no_of_players
FROM ({TYPED_SQL}) WHERE season = 2023 GROUP BY team
"""

def auction_team_country_players(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    """Players bought per (team, country) in one season, pairs without players left out."""
    return auction.team_country_players(_bids(spark, root), season)


TEAM_COUNTRY_PLAYERS_SQL = f"""
SELECT team, country, COUNT(*) AS players_bought FROM ({TYPED_SQL})
WHERE season = 2023 AND team IS NOT NULL AND country IS NOT NULL AND winning_bid IS NOT NULL
GROUP BY team, country
"""

PROFILE_SQL = """
SELECT COUNT(*) AS row_count, 7 AS column_count,
       ['serial_no', 'player', 'country', 'team', 'base_price', 'winning_bid', 'season'] AS column_names,
       ['string', 'string', 'string', 'string', 'string', 'string', 'string'] AS column_types
FROM auction_bids
"""
