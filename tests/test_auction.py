"""Auction reports against their SQL statements."""

from __future__ import annotations

import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import auction

CASES = [
    (auction.auction_typed_load, auction.TYPED_SQL),
    (auction.auction_profile, auction.PROFILE_SQL),
    (auction.auction_country_players, auction.COUNTRY_PLAYERS_SQL),
    (auction.auction_bid_rank, auction.BID_RANK_SQL),
    (auction.auction_season_dense_rank, auction.SEASON_DENSE_RANK_SQL),
    (auction.auction_country_spend, auction.COUNTRY_SPEND_SQL),
    (auction.auction_bid_premium, auction.BID_PREMIUM_SQL),
    (auction.auction_top_bids, auction.TOP_BIDS_SQL),
    (auction.auction_player_cumulative, auction.PLAYER_CUMULATIVE_SQL),
    (auction.auction_team_cumulative, auction.TEAM_CUMULATIVE_SQL),
    (auction.auction_team_summary, auction.TEAM_SUMMARY_SQL),
    (auction.auction_team_country_players, auction.TEAM_COUNTRY_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_auction_job_matches_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_typed_load_keeps_one_season(spark, sf001):
    from pyspark.sql import functions as F
    out = auction.auction_typed_load(spark, sf001, season=2015, table="auction_typed_2015")
    assert out.count() > 0
    assert out.where(F.col("season") != 2015).count() == 0
