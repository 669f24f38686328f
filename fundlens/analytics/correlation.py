"""Pairwise correlation and clustering of fund returns.

All funds share a date grid: the dates on which any fund has a price. Prices are forward-filled from
a fund's first date to the end of the grid, so its return is 0 on missing dates. Two funds therefore
overlap on the last n grid dates, where n is the length of the shorter return series.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fundlens.cleaning.funds import get_fund_attributes
from fundlens.operators.components import connected_components
from fundlens.operators.joins import join_aggregate
from fundlens.operators.tiles import (
    BLOCK_SIZE,
    ScoreBound,
    Tile,
    map_tiles_with_pruning,
    map_tiles,
    find_nearest_peers,
)
from fundlens.operators.timeseries import with_returns
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_COMMON_DAYS = 90
SUBSTITUTE_CORRELATION = 0.9

_DECIMALS = 8
_PROJECTIONS = 16
_CONES_PER_BLOCK = 16


class _BlockSummary(NamedTuple):
    """Bounding cones, defined by ``axes`` and ``angles``, for a block's centred return vectors.

    ``shortest`` is the minimum series length in the block. For every fund, the centred norm of its
    latest n returns is at least ``recent_share[n]`` times that of its full series.
    """

    axes: np.ndarray
    angles: np.ndarray
    shortest: int
    recent_share: np.ndarray


def correlation_matrix(
    prices: DataFrame,
    master: DataFrame,
    within: str = "fund_house",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the upper triangle of each fund group's correlation matrix, one row per cell.

    The correlation is null if either fund's returns have zero variance over the common days. The
    output is quadratic in group size; for large groups, use :func:`find_most_correlated_peers` or
    :func:`cluster_correlated_funds`, whose output is linear.
    """

    def compute_tile_cells(tile: Tile) -> pd.DataFrame:
        correlation, common_days = _compute_correlations(tile)
        cells = tile.cells(np.ones(correlation.shape, dtype=bool))
        funds = tile.members(cells)
        return pd.DataFrame(
            {
                "fund_a": np.minimum(*funds),
                "fund_b": np.maximum(*funds),
                within: tile.left["peer_group"].iloc[0],
                "common_days": common_days[cells],
                "correlation": correlation[cells],
            }
        )

    schema = f"fund_a bigint, fund_b bigint, {within} string, common_days bigint, correlation double"
    series = _collect_return_series(prices).drop("locality", "bulk")
    return map_tiles(
        _get_peer_groups(master, within), series, compute_tile_cells, schema, block_size
    )


def find_most_correlated_peers(
    prices: DataFrame,
    master: DataFrame,
    top_k: int = 3,
    min_common_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each fund's ``top_k`` most correlated peers within its sub-category."""
    peers = find_nearest_peers(
        _get_peer_groups(master, "sub_category"),
        _collect_return_series(prices),
        lambda tile: _compute_correlations(tile, min_common_days),
        _build_correlation_bound(min_common_days),
        top_k,
        _DECIMALS,
        block_size,
    )
    return peers.drop("support").toDF(
        "amfi_code", "peer_rank", "peer_code", "correlation"
    )


def cluster_correlated_funds(
    prices: DataFrame,
    master: DataFrame,
    threshold: float = SUBSTITUTE_CORRELATION,
    min_common_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster highly correlated funds within each sub-category using connected components.

    Every priced fund in ``master`` is assigned its cluster's lowest fund code and size. Each tile
    emits at most one edge per fund, so a large clique never produces a large edge list.
    """

    def compute_tile_edges(tile: Tile) -> pd.DataFrame:
        correlation, _ = _compute_correlations(tile, min_common_days)
        correlated_cells = tile.cells(np.round(correlation, _DECIMALS) >= threshold)
        return _compute_spanning_edges(*tile.members(correlated_cells))

    groups = _get_peer_groups(master, "sub_category")
    series = _collect_return_series(prices)
    schema = "node bigint, root bigint"
    bound = _build_correlation_bound(min_common_days)
    edges = map_tiles_with_pruning(
        groups,
        series,
        compute_tile_edges,
        schema,
        bound,
        lambda block: threshold,
        block_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "amfi_code")
    non_root_counts = roots.groupBy(col("root").alias("group_id")).count()
    members = (
        get_fund_attributes(master)
        .join(prices.select("amfi_code").distinct(), "amfi_code")
        .join(roots, "amfi_code", "left")
        .withColumn("group_id", coalesce("root", "amfi_code"))
    )
    return join_aggregate(members, non_root_counts, "group_id", "left").select(
        "amfi_code", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def _get_peer_groups(master: DataFrame, group_col: str) -> DataFrame:
    return get_fund_attributes(master, group_col).toDF("member", "peer_group")


def _collect_return_series(prices: DataFrame) -> DataFrame:
    """Collect each fund's returns into one row, with ``age`` as offsets from the last grid date.

    The calendar bounds the size of the arrays and the grid, so the grid is safe to broadcast.
    ``locality`` is a random-projection LSH signature; highly correlated funds share most bits.
    """
    random_weights = [
        bit_get(xxhash64("age"), lit(bit)) - 0.5 for bit in range(_PROJECTIONS)
    ]
    signature = array(
        *[F.sum(col("daily_return") * weight) > 0 for weight in random_weights]
    )
    dates = prices.select("date").distinct().agg(collect_list("date").alias("dates"))
    date_grid = dates.select(
        posexplode(sort_array("dates", asc=False)).alias("age", "date")
    )
    return (
        with_returns(prices, "amfi_code", "nav")
        .join(broadcast(date_grid), "date")
        .groupBy(col("amfi_code").alias("member"))
        .agg(
            F.max("age").alias("length"),
            signature.alias("locality"),
            collect_list(
                when(col("daily_return").isNotNull(), struct("age", "daily_return"))
            ).alias("moves"),
        )
        .withColumn("bulk", lit(1))
        .select(
            "member", "length", "locality", "bulk", "moves.age", "moves.daily_return"
        )
    )


def _compute_correlations(
    tile: Tile, min_common_days: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's Pearson correlations (NaN where undefined) and common-day counts.

    Rows are zero-padded beyond a fund's history, so a single matrix product sums over only the
    common days. Per-fund sums over those days are looked up from prefix sums.
    """
    width = max(tile.left["length"].max(), tile.right["length"].max()) + 1
    left = _build_shifted_return_matrix(tile.left, width)
    right = (
        left if tile.on_diagonal else _build_shifted_return_matrix(tile.right, width)
    )
    days = np.minimum.outer(
        tile.left["length"].to_numpy(), tile.right["length"].to_numpy()
    )
    left_sum, left_sq_dev = _compute_prefix_moments(left, days)
    right_sum, right_sq_dev = (
        moment.T for moment in _compute_prefix_moments(right, days.T)
    )
    co_moment = left @ right.T - left_sum * right_sum / np.maximum(days, 1)
    is_defined = (days >= min_common_days) & (left_sq_dev > 0) & (right_sq_dev > 0)
    denominator = np.sqrt(np.where(is_defined, left_sq_dev * right_sq_dev, np.nan))
    return np.clip(co_moment / denominator, -1.0, 1.0), days


def _build_correlation_bound(min_common_days: int) -> ScoreBound:
    return ScoreBound(
        partial(_summarise_block, min_common_days=min_common_days),
        _correlation_upper_bound,
    )


def _summarise_block(funds: pd.DataFrame, min_common_days: int) -> _BlockSummary | None:
    """Build bounding cones by farthest-first traversal, skipping short or constant series."""
    lengths = funds["length"].to_numpy()
    returns = _build_shifted_return_matrix(funds, lengths.max() + 1)
    days = np.minimum.outer(lengths, np.arange(returns.shape[1]))
    sums, sq_devs = _compute_prefix_moments(returns, days)
    is_valid = (lengths >= min_common_days) & (sq_devs[:, -1] > 0)
    if not is_valid.any():
        return None
    lengths = lengths[is_valid, None]
    sq_devs = sq_devs[is_valid].clip(0)
    centred = (returns[is_valid] - sums[is_valid, -1:] / lengths) * (
        days[is_valid] < lengths
    )
    unit_vectors = centred / np.sqrt(sq_devs[:, -1:])

    axes = unit_vectors[:1]
    while len(axes) < min(_CONES_PER_BLOCK, len(unit_vectors)):
        axes = np.vstack(
            [axes, unit_vectors[(unit_vectors @ axes.T).max(axis=1).argmin()]]
        )
    cosines = unit_vectors @ axes.T
    angles = np.zeros(len(axes))
    np.maximum.at(
        angles, cosines.argmax(axis=1), np.arccos(cosines.max(axis=1).clip(-1, 1))
    )
    return _BlockSummary(
        axes, angles, lengths.min(), np.sqrt(sq_devs / sq_devs[:, -1:]).min(axis=0)
    )


def _correlation_upper_bound(
    one: _BlockSummary | None, other: _BlockSummary | None
) -> float:
    """Return an upper bound on the correlation between funds from two blocks.

    The triangle inequality bounds the cosine similarity of two full series. Their correlation is
    that cosine divided by the ratio of the older fund's common-day centred norm to its full one.
    """
    if one is None or other is None:
        return np.nan
    width = min(one.axes.shape[1], other.axes.shape[1])
    axis_angles = np.arccos((one.axes[:, :width] @ other.axes[:, :width].T).clip(-1, 1))
    min_angle = (
        (axis_angles - np.add.outer(one.angles, other.angles)).min().clip(0, np.pi / 2)
    )
    norm_ratio = min(
        a.recent_share[: b.shortest + 1][-1] for a, b in ((one, other), (other, one))
    )
    return np.cos(min_angle) / norm_ratio if norm_ratio > 0 else 1.0


def _build_shifted_return_matrix(funds: pd.DataFrame, width: int) -> np.ndarray:
    """Build one row of returns per fund, latest first, with the latest return subtracted from each.

    Correlation is shift-invariant. This shift avoids catastrophic cancellation in the sums of
    squares and makes a constant run of returns exactly zero.
    """
    matrix = np.zeros((len(funds), width))
    for row, fund in zip(matrix, funds.itertuples()):
        row[fund.age] = fund.daily_return
        row[: fund.length] -= row[0]
    return matrix


def _compute_prefix_moments(
    matrix: np.ndarray, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and sum of squared deviations of the first ``days[i, j]`` entries of row i."""
    days = np.maximum(days, 1)
    total = np.take_along_axis(matrix.cumsum(axis=1), days - 1, axis=1)
    sum_squares = np.take_along_axis(np.square(matrix).cumsum(axis=1), days - 1, axis=1)
    return total, sum_squares - total * total / days


def _compute_spanning_edges(one: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    """Reduce a tile's edges to one per fund, pointing to the lowest fund code in its component."""
    funds, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    neighbours = np.roll(endpoints, len(one))
    parents = np.arange(len(funds))
    while np.any(parents[endpoints] != parents[neighbours]):
        np.minimum.at(parents, parents[endpoints], parents[neighbours])
        parents = parents[parents]
    return pd.DataFrame({"node": funds, "root": funds[parents]})
