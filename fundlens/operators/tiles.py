"""Exact all-pairs comparison within groups, without a pairwise self-join.

Each group is split into blocks of bounded size, and each task processes one tile: a pair of blocks
compared as matrices. The task emits only what the caller needs from the tile, such as each
member's top matches. Memory per task is independent of group size, and a large group is
distributed over as many tasks as it has tiles.

Searches can prune tiles. Similar members are placed in the same blocks, each block is reduced to a
small summary, and a tile is skipped if the upper bound from its two summaries is below the score
threshold.
"""

from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundlens.operators.joins import join_aggregate
from fundlens.operators.ranking import top_per_group, with_running_count
from fundlens.runtime import materialize, register_module_by_value, repartition_by_keys

register_module_by_value(__name__)

BLOCK_SIZE = 1024

_SUMMARIES_PER_BLOCK = 128
# Tolerance on pruning bounds, to allow for floating-point error and score rounding.
_PRUNING_MARGIN = 1e-5


class Tile(NamedTuple):
    """Two blocks of one group, each sorted by ``member``; diagonal tiles use one block twice."""

    left: pd.DataFrame
    right: pd.DataFrame

    @property
    def on_diagonal(self) -> bool:
        return self.left is self.right

    def cells(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices set in ``mask``, excluding self and duplicate pairs."""
        return np.nonzero(np.triu(mask, 1) if self.on_diagonal else mask)

    def members(
        self, cells: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right member IDs for each cell."""
        rows, columns = cells
        return (
            self.left["member"].to_numpy()[rows],
            self.right["member"].to_numpy()[columns],
        )


class ScoreBound(NamedTuple):
    """Upper bound on the scores between two blocks, used to prune tiles.

    ``outline`` summarises a block. ``ceiling`` computes the bound from two summaries, or returns
    NaN if the blocks have no candidate pairs.
    """

    outline: Callable[[pd.DataFrame], Any]
    ceiling: Callable[[Any, Any], float]


def map_tiles(
    groups: DataFrame,
    features: DataFrame,
    compare: Callable[[Tile], pd.DataFrame],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compare`` to every tile, covering each pair of members in a group exactly once.

    ``groups`` has the columns ``member`` and ``peer_group``; members with a null group are
    excluded. ``features`` has one row per ``member`` with the columns that ``compare`` needs.
    """
    groups = groups.where(col("peer_group").isNotNull())
    block_counts = groups.groupBy("peer_group").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    copies = (
        features.join(join_aggregate(groups, block_counts, "peer_group"), "member")
        .withColumn("block", pmod(xxhash64("member"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )
    return _compare_copies(copies, compare, schema)


def map_tiles_with_pruning(
    groups: DataFrame,
    features: DataFrame,
    compare: Callable[[Tile], pd.DataFrame],
    schema: str,
    bound: ScoreBound,
    threshold_fn: Callable[[pd.DataFrame], float],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like :func:`map_tiles`, but skip tiles that cannot reach either block's score threshold.

    ``threshold_fn`` computes a block's threshold. ``features`` also needs ``locality``, a sort key
    that keeps similar members together, and ``bulk``, the member's weight towards ``block_size``.
    Neither column affects the result.
    """
    members = materialize(features.join(groups.dropna(), "member"))
    member_offsets = with_running_count(
        members.select("peer_group", "locality", "member", "bulk"),
        ["peer_group"],
        ["locality", "member"],
        weight="bulk",
    )
    block_id = floor(col("preceding") / block_size).alias("block")
    blocked = members.join(
        materialize(member_offsets.select("member", "total", block_id)), "member"
    )

    def summarise_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        summary = cloudpickle.dumps((threshold_fn(pdf), bound.outline(pdf)))
        return pd.DataFrame([(*key, pdf["member"].min(), summary)])

    def find_candidate_block_pairs(tile: Tile) -> pd.DataFrame:
        left, right = (list(map(cloudpickle.loads, side["summary"])) for side in tile)
        slack = [[bound.ceiling(a, b) - min(x, y) for y, b in right] for x, a in left]
        rows, columns = tile.cells(np.array(slack) >= -_PRUNING_MARGIN)
        block_ids = (
            tile.left["number"].to_numpy()[rows],
            tile.right["number"].to_numpy()[columns],
        )
        symmetric_pairs = {
            "block": np.concatenate(block_ids),
            "other": np.concatenate(block_ids[::-1]),
        }
        return pd.DataFrame(
            {"peer_group": tile.left["peer_group"].iloc[0], **symmetric_pairs}
        )

    block_summaries = materialize(
        repartition_by_keys(
            blocked.where(col("total") > block_size), "peer_group", "block"
        )
        .groupBy("peer_group", "block")
        .applyInPandas(
            summarise_block,
            "peer_group string, number bigint, member bigint, summary binary",
        )
    )
    block_pairs = map_tiles(
        block_summaries.select("member", "peer_group"),
        block_summaries.drop("peer_group"),
        find_candidate_block_pairs,
        "peer_group string, block bigint, other bigint",
        _SUMMARIES_PER_BLOCK,
    )
    diagonal = blocked.withColumn("other", col("block"))
    copies = diagonal.unionByName(blocked.join(block_pairs, ["peer_group", "block"]))
    return _compare_copies(copies, compare, schema)


def find_nearest_peers(
    groups: DataFrame,
    features: DataFrame,
    similarity_fn: Callable[[Tile], tuple[np.ndarray, np.ndarray]],
    bound: ScoreBound,
    count: int,
    decimals: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each member's ``count`` most similar peers: member, peer_rank, peer, score, support.

    ``similarity_fn`` returns two left-by-right matrices for a tile: the score (NaN for
    non-candidate pairs) and the number of supporting observations. Scores are compared at
    ``decimals`` decimal places, with ties broken by the lowest peer ID. The result is exact,
    because a member's global top peers are also its top peers within their tiles. A tile is pruned
    if it cannot match the top scores that its members already have within their own blocks.
    """

    def compute_pruning_threshold(block: pd.DataFrame) -> float:
        score, _ = similarity_fn(Tile(block, block))
        can_have_peers = ~np.isnan(score.diagonal())
        np.fill_diagonal(score, np.nan)
        sorted_scores = np.sort(np.where(np.isnan(score), -np.inf, score), axis=1)
        return sorted_scores[can_have_peers, -min(count, len(block))].min(
            initial=np.inf
        )

    def find_top_k_in_tile(tile: Tile) -> pd.DataFrame:
        score, support = similarity_fn(tile)
        if tile.on_diagonal:
            np.fill_diagonal(score, np.nan)
            return _top_k_per_row(tile, score, support, count, decimals)
        transposed = Tile(tile.right, tile.left)
        return pd.concat(
            [
                _top_k_per_row(tile, score, support, count, decimals),
                _top_k_per_row(transposed, score.T, support.T, count, decimals),
            ]
        )

    schema = "member bigint, peer bigint, score double, support int, comparable double"
    candidates = map_tiles_with_pruning(
        groups,
        features,
        find_top_k_in_tile,
        schema,
        bound,
        compute_pruning_threshold,
        block_size,
    )
    top_peers = top_per_group(
        candidates, ["member"], [desc("comparable"), "peer"], count, "peer_rank"
    )
    return top_peers.select("member", "peer_rank", "peer", "score", "support")


def _compare_copies(
    copies: DataFrame, compare: Callable[[Tile], pd.DataFrame], schema: str
) -> DataFrame:
    """Group replicated members into tiles and apply ``compare`` to each.

    ``copies`` has one row per member for every ``other`` block paired with its own ``block``.
    """

    def compare_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        pdf = pdf.sort_values("member")
        left = pdf[pdf["block"] == low]
        right = left if low == high else pdf[pdf["block"] == high]
        return (
            pd.DataFrame() if left.empty or right.empty else compare(Tile(left, right))
        )

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = repartition_by_keys(copies.withColumns(tile_keys), "peer_group", *tile_keys)
    return tiles.groupBy("peer_group", *tile_keys).applyInPandas(compare_tile, schema)


def _top_k_per_row(
    tile: Tile, score: np.ndarray, support: np.ndarray, count: int, decimals: int
) -> pd.DataFrame:
    rounded_scores = np.round(score, decimals)
    # NaN sorts last, and the stable sort preserves member order for ties.
    top_indices = np.argsort(-rounded_scores, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(score, top_indices, axis=1)))
    cells = (rows, top_indices[rows, ranks])
    member, peer = tile.members(cells)
    return pd.DataFrame(
        {
            "member": member,
            "peer": peer,
            "score": score[cells],
            "support": support[cells],
            "comparable": rounded_scores[cells],
        }
    )
