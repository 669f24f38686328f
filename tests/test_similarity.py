"""Tests for tiled correlation and overlap against pandas, with one or many tiles per group."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from fundlens.analytics import correlation, overlap
from fundlens.sources.schemas import FUND_MASTER
from tests.support import approx_rows, make_df, make_prices_df, collect_tuples

pytestmark = pytest.mark.parametrize("block_size", [3, 1024])

DAYS = 120


def make_fund_master(spark, groups: dict[int, str | None]):
    rows = [
        {"amfi_code": fund, "fund_house": group, "sub_category": group}
        for fund, group in groups.items()
    ]
    return make_df(spark, FUND_MASTER, rows * 2)


def make_irregular_navs() -> dict[int, list]:
    """Generate NAV series that start late, end early, have gaps, are identical or are constant."""
    rng = np.random.default_rng(5)
    market_returns = rng.normal(0, 0.01, DAYS)
    days = np.arange(DAYS)
    navs = {}
    for fund in range(1, 11):
        series = 10 * np.cumprod(1 + market_returns + rng.normal(0, 0.002 * fund, DAYS))
        price_mask = (rng.random(DAYS) > 0.1) & (days >= 4 * fund) & (days != 50)
        navs[fund] = [
            nav if has_price else None for nav, has_price in zip(series, price_mask)
        ]
    navs[11] = navs[12] = navs[2]
    navs[13] = [7.0] * DAYS
    navs[14] = navs[1][:20]
    navs[15] = [None] * (DAYS - 1) + [3.0]
    return navs


def compute_aligned_returns(navs: dict[int, list]) -> pd.DataFrame:
    nav_matrix = pd.DataFrame(
        {fund: pd.Series(series, dtype=float) for fund, series in navs.items()}
    )
    return nav_matrix.dropna(how="all").ffill().pct_change(fill_method=None)


def get_top_three_peers(
    scores: dict[tuple[int, int], float], decimals: int
) -> list[tuple[int, int, int]]:
    sorted_pairs = sorted(
        scores, key=lambda pair: (pair[0], -round(scores[pair], decimals), pair[1])
    )
    return [
        (fund, rank, peer)
        for fund, pairs in itertools.groupby(sorted_pairs, key=lambda pair: pair[0])
        for rank, (_, peer) in zip((1, 2, 3), pairs)
    ]


def test_correlation_matrix_has_one_row_per_pair_within_fund_house(spark, block_size):
    navs = make_irregular_navs()
    groups = dict.fromkeys(navs, "North") | {
        5: "South",
        6: "South",
        7: None,
        8: None,
        99: "North",
    }
    returns = compute_aligned_returns(navs)
    correlations = returns.corr().replace({np.nan: None})
    expected = [
        (a, b, groups[a], len(returns[[a, b]].dropna()), correlations.loc[a, b])
        for a, b in itertools.combinations(navs, 2)
        if groups[a] and groups[a] == groups[b]
    ]
    result_df = correlation.correlation_matrix(
        make_prices_df(spark, navs),
        make_fund_master(spark, groups),
        block_size=block_size,
    )
    assert collect_tuples(result_df) == approx_rows(expected)


def test_most_correlated_peers_break_ties_by_amfi_code(spark, block_size):
    navs = make_irregular_navs()
    correlations = compute_aligned_returns(navs).corr(min_periods=90).stack()
    scores = {pair: score for pair, score in correlations.items() if pair[0] != pair[1]}
    result_df = correlation.find_most_correlated_peers(
        make_prices_df(spark, navs),
        make_fund_master(spark, dict.fromkeys(navs, "A")),
        block_size=block_size,
    )
    assert collect_tuples(result_df) == approx_rows(
        (fund, rank, peer, scores[fund, peer])
        for fund, rank, peer in get_top_three_peers(scores, 8)
    )


def test_correlated_funds_are_clustered_transitively(spark, block_size):
    # Returns are sine waves 20 degrees apart, so only adjacent funds link: cos 20 > 0.9 > cos 40.
    chain = [7, 3, 9, 2, 8, 5, 4, 6]
    phases = {fund: 20 * index for index, fund in enumerate(chain)} | {1: 250, 10: 0}
    navs = {
        fund: np.cumprod(
            1 + 0.01 * np.sin(np.radians(30 * np.arange(DAYS + 1) + phase))
        )
        for fund, phase in phases.items()
    }
    groups = dict.fromkeys(navs, "A") | {10: None, 99: "A"}
    result_df = correlation.cluster_correlated_funds(
        make_prices_df(spark, navs),
        make_fund_master(spark, groups),
        block_size=block_size,
    )
    assert collect_tuples(result_df) == [
        (1, 1, 1),
        *[(fund, 2, 8) for fund in sorted(chain)],
        (10, 10, 1),
    ]


def test_overlap_matches_brute_force(spark, block_size, monkeypatch):
    monkeypatch.setattr(overlap, "_STOCKS_PER_PLACE", 3)
    rng = random.Random(2)
    weights = {
        fund: {
            stock: rng.choice([0.1, 0.2, 0.3]) for stock in rng.sample("ABCDEFGH", 3)
        }
        for fund in range(1, 13)
    }
    weights[13] = {"only mine": 50.0}
    weights[14], weights[15] = dict.fromkeys("ABCDEF", 0.1), dict.fromkeys(
        "CDEFGH", 0.2
    )
    overlap_weights = {
        (a, b): [min(weights[a][stock], weights[b][stock]) for stock in common_stocks]
        for a, b in itertools.permutations(weights, 2)
        if (common_stocks := weights[a].keys() & weights[b].keys())
    }
    scores = {pair: sum(min_weights) for pair, min_weights in overlap_weights.items()}
    portfolios_df = make_df(
        spark,
        "amfi_code bigint, stock_symbol string, weight_pct double",
        [(fund, *holding) for fund in weights for holding in weights[fund].items()],
    )
    master_df = make_fund_master(spark, dict.fromkeys(weights, "A"))
    result_df = overlap.find_most_overlapping_peers(
        portfolios_df, master_df, block_size=block_size
    )
    assert collect_tuples(result_df) == approx_rows(
        (fund, rank, peer, len(overlap_weights[fund, peer]), scores[fund, peer])
        for fund, rank, peer in get_top_three_peers(scores, 6)
    )
