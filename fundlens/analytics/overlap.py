"""Portfolio overlap between funds.

A few stocks appear in nearly every fund, so a self-join on stock would produce each fund pair many
times. Portfolios are compared tile by tile instead. Only stocks also held by a peer are kept, so
portfolio size is bounded by the number of stocks in the market. A large portfolio occupies several
slots in its block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, struct, xxhash64

from fundlens.cleaning.funds import get_fund_attributes
from fundlens.operators.tiles import BLOCK_SIZE, ScoreBound, Tile, find_nearest_peers
from fundlens.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

_STOCKS_PER_PLACE = 1024
_DECIMALS = 6


def find_most_overlapping_peers(
    portfolios: DataFrame,
    master: DataFrame,
    count: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each fund's top ``count`` peers by holdings overlap within its sub-category.

    ``portfolios`` is the output of :func:`fundlens.cleaning.funds.get_current_portfolios`. The
    overlap of two funds is the sum of the smaller of their weights in each common stock.
    """
    peer_groups = get_fund_attributes(master, "sub_category").toDF(
        "member", "peer_group"
    )
    weights = portfolios.select(
        col("amfi_code").alias("member"), "stock_symbol", "weight_pct"
    )
    holdings = materialize(weights.join(peer_groups, "member"))
    stock_keys = ["peer_group", "stock_symbol"]
    shared_stocks = (
        holdings.groupBy(stock_keys).count().where(col("count") > 1).hint("rebalance")
    )
    features = (
        holdings.join(shared_stocks, stock_keys, "left_semi")
        .groupBy("member")
        .agg(
            collect_list(struct("stock_symbol", "weight_pct")).alias("stocks"),
            F.min(xxhash64("stock_symbol")).alias("locality"),
            ceil(F.count("*") / _STOCKS_PER_PLACE).alias("bulk"),
        )
        .select(
            "member", "locality", "bulk", "stocks.stock_symbol", "stocks.weight_pct"
        )
    )
    bound = ScoreBound(_get_max_stock_weights, _overlap_upper_bound)
    peers = find_nearest_peers(
        peer_groups, features, _compute_overlaps, bound, count, _DECIMALS, block_size
    )
    return peers.select(
        col("member").alias("amfi_code"),
        "peer_rank",
        col("peer").alias("peer_code"),
        col("support").alias("common_stocks"),
        col("score").alias("overlap_pct"),
    )


def _get_max_stock_weights(funds: pd.DataFrame) -> dict[str, float]:
    return {
        stock: weights.max()
        for stock, (_, weights) in _index_holdings_by_stock(funds).items()
    }


def _overlap_upper_bound(one: dict[str, float], other: dict[str, float]) -> float:
    """Return an upper bound on fund overlap between two blocks from their maximum stock weights."""
    return (
        sum(min(one[stock], other[stock]) for stock in one.keys() & other.keys())
        or np.nan
    )


def _compute_overlaps(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of pairwise overlap (NaN if no stocks are shared) and common stock counts."""
    overlap = np.zeros((len(tile.left), len(tile.right)))
    common_counts = np.zeros(overlap.shape, dtype=np.int32)
    left = _index_holdings_by_stock(tile.left)
    right = left if tile.on_diagonal else _index_holdings_by_stock(tile.right)
    for stock in sorted(left.keys() & right.keys()):
        (rows, row_weights), (columns, column_weights) = left[stock], right[stock]
        pair_idx = np.ix_(rows, columns)
        overlap[pair_idx] += np.minimum.outer(row_weights, column_weights)
        common_counts[pair_idx] += 1
    return np.where(common_counts > 0, overlap, np.nan), common_counts


def _index_holdings_by_stock(
    funds: pd.DataFrame,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index from each stock to the block row indices and weights of its funds."""
    fund_idx = np.repeat(np.arange(len(funds)), funds["weight_pct"].map(len))
    weights = np.concatenate(funds["weight_pct"].to_list())
    stocks = pd.Series(np.concatenate(funds["stock_symbol"].to_list()))
    return {
        stock: (fund_idx[holding_idx], weights[holding_idx])
        for stock, holding_idx in stocks.groupby(stocks).indices.items()
    }
