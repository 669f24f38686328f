"""Tests that peer searches in a large, clustered group prune most tiles and match brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from fundlens.analytics import correlation, overlap
from fundlens.operators import tiles
from tests.support import make_df, make_prices_df, collect_tuples
from tests.test_similarity import (
    get_top_three_peers,
    compute_aligned_returns,
    make_fund_master,
)

FUNDS, STYLES, BLOCK_SIZE = 240, 8, 10
TOTAL_TILE_COUNT = (FUNDS // BLOCK_SIZE) * (FUNDS // BLOCK_SIZE + 1) // 2


@pytest.fixture
def visited(monkeypatch):
    """Record the tile count of each comparison; the last entry is the fund-level comparison."""
    tile_counts = []
    original_compare_copies = tiles._compare_copies

    def spy_compare_copies(copies_df, *args):
        block_pairs_df = copies_df.filter(col("block") <= col("other")).select(
            "block", "other"
        )
        tile_counts.append(block_pairs_df.distinct().count())
        return original_compare_copies(copies_df, *args)

    monkeypatch.setattr(tiles, "_compare_copies", spy_compare_copies)
    return tile_counts


def test_correlation_searches_prune_tiles(spark, visited):
    rng = np.random.default_rng(0)
    style_returns = rng.normal(0, 0.01, (STYLES, 150))
    navs = {}
    for fund in range(FUNDS):
        series = np.cumprod(
            1 + style_returns[fund % STYLES] + rng.normal(0, 0.0005, 150)
        )
        navs[fund] = [None] * (fund % 4 * 10) + series[fund % 4 * 10 :].tolist()
    prices_df = make_prices_df(spark, navs)
    master_df = make_fund_master(spark, dict.fromkeys(navs, "A"))

    correlations = compute_aligned_returns(navs).corr(min_periods=90).stack()
    expected = get_top_three_peers(
        {pair: r for pair, r in correlations.items() if pair[0] != pair[1]}, 8
    )
    peers_df = correlation.find_most_correlated_peers(
        prices_df, master_df, block_size=BLOCK_SIZE
    )
    assert (
        collect_tuples(peers_df.drop("correlation")) == expected
        and visited[-1] < TOTAL_TILE_COUNT / 2
    )

    clusters_df = correlation.cluster_correlated_funds(
        prices_df, master_df, block_size=BLOCK_SIZE
    )
    assert collect_tuples(clusters_df) == [
        (fund, fund % STYLES, FUNDS // STYLES) for fund in navs
    ]
    assert visited[-1] < TOTAL_TILE_COUNT / 2


def test_overlap_search_prunes_tiles(spark, visited):
    rng = np.random.default_rng(1)
    weights = [
        {"in every fund": 2.0}
        | {f"{fund % STYLES}-{n}": rng.uniform(5, 9) for n in range(6)}
        for fund in range(FUNDS)
    ]
    scores = {
        (a, b): sum(
            min(weights[a][stock], weights[b][stock])
            for stock in weights[a].keys() & weights[b]
        )
        for a, b in itertools.permutations(range(FUNDS), 2)
    }
    rows = [
        (fund, *holding)
        for fund, fund_weights in enumerate(weights)
        for holding in fund_weights.items()
    ]
    result_df = overlap.find_most_overlapping_peers(
        make_df(
            spark, "amfi_code bigint, stock_symbol string, weight_pct double", rows
        ),
        make_fund_master(spark, dict.fromkeys(range(FUNDS), "A")),
        block_size=BLOCK_SIZE,
    )
    assert collect_tuples(
        result_df, "amfi_code", "peer_rank", "peer_code"
    ) == get_top_three_peers(scores, 6)
    assert visited[-1] < TOTAL_TILE_COUNT / 2
