"""Exact top-k inner-product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and vectors into shards. Each task multiplies one block by
one shard and keeps only the top-k matches per query. These partial results are merged by tree
aggregation, so the query-vector cross join is never materialized as rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fundlens.runtime import materialize, register_module_by_value, repartition_by_keys

register_module_by_value(__name__)

# Maximum number of scores a task holds in memory at once.
_SCORES_PER_BATCH = 1 << 20
_MAX_SCORE = np.iinfo(np.int64).max


def quantize(embedding: str, levels: int) -> Column:
    """Quantize each component x to ``floor(levels * x)``, or null if x is null or non-finite."""
    return transform(
        embedding, lambda x: when(_is_finite(x), floor(x.cast("double") * levels))
    )


def find_top_k_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    tile_components: int = 1 << 20,
    merge_fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` vectors per query by inner product, breaking ties by smallest id.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Scores are exact integers clipped to
    64 bits when both inputs have integer embeddings, and doubles otherwise.

    Rows with a null id, a null embedding or a null or non-finite component are dropped. Shorter
    embeddings are zero-padded. Rows are deduplicated by id, keeping the maximum embedding. A query
    returns fewer than ``k`` rows if there are not enough candidates.

    Each block or shard holds about ``tile_components`` values, and each merge combines up to
    ``merge_fan_in`` partial results.
    """
    if k < 1 or merge_fan_in < 2:
        raise ValueError("k must be at least 1 and merge_fan_in at least 2.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, vectors = _prepare_vectors(queries, dtype), _prepare_vectors(
        vectors, dtype
    )
    n_blocks = _compute_num_partitions(queries, tile_components)
    n_shards = _compute_num_partitions(vectors, tile_components)

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled_df = df.select("*", block.alias("block"), shard.alias("shard"))
        return repartition_by_keys(tiled_df, "block", "shard").groupBy("block", "shard")

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, vector_table, k + exclude_own_id)

    candidates_df = (
        group_by_tile(
            queries, _hash_partition_id(n_blocks), _explode_partition_ids(n_shards)
        )
        .cogroup(
            group_by_tile(
                vectors, _explode_partition_ids(n_blocks), _hash_partition_id(n_shards)
            )
        )
        .applyInArrow(
            search_tile,
            f"query_id bigint, shard bigint, cost array<{dtype}>, id array<bigint>",
        )
    )
    matches = arrays_zip("cost", "id")
    if exclude_own_id:
        matches = F.filter(matches, lambda match: match["id"] != col("query_id"))
    top_k_df = candidates_df.select("query_id", "shard", _take_top_k(matches, k))
    while n_shards > 1:
        n_shards = math.ceil(n_shards / merge_fan_in)
        top_k_df = top_k_df.groupBy(
            "query_id", (col("shard") % n_shards).alias("shard")
        ).agg(_take_top_k(flatten(collect_list("best")), k))
    return top_k_df.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("vec_id"),
        (0 - col("col.cost")).alias("score"),
    )


def _is_finite(component: Column) -> Column:
    return coalesce(F.abs(component.cast("double")) < math.inf, lit(False))


def _prepare_vectors(df: DataFrame, dtype: str) -> DataFrame:
    return materialize(
        df.filter(col("vec_id").isNotNull() & forall("embedding", _is_finite))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("embedding").cast(f"array<{dtype}>")).alias("embedding"))
    )


def _compute_num_partitions(df: DataFrame, tile_components: int) -> int:
    n_components = df.agg(F.sum(size("embedding") + 1)).first()[0] or 1
    return math.ceil(n_components / tile_components)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1).cast("long")))


def _take_top_k(matches: Column, k: int) -> Column:
    """Return the ``k`` lowest-cost (cost, id) structs, where cost is the negated score."""
    return F.slice(sort_array(matches), 1, k).alias("best")


def _search_tile(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    """Return one row per query with the costs and ids of its top ``k`` vectors, unsorted."""
    if not len(vector_table):
        query_table = query_table.slice(0, 0)
    (query_ids, queries), (vector_ids, vectors) = _build_embedding_matrix(
        query_table
    ), _build_embedding_matrix(vector_table)
    dim = min(queries.shape[1], vectors.shape[1])
    k = min(k, len(vector_ids))
    matmul = _make_matmul(queries[:, :dim], vectors[:, :dim])
    top_indices = np.empty((len(query_ids), k), np.int64)
    costs = np.empty(top_indices.shape, vectors.dtype)
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(vector_ids)))
    for start in range(0, len(query_ids), batch_size):
        batch = slice(start, start + batch_size)
        scores = matmul(queries[batch, :dim])
        top_indices[batch] = _select_top_k_indices(scores, k)
        costs[batch] = -np.take_along_axis(scores, top_indices[batch], axis=1)
    to_list_array = partial(pa.ListArray.from_arrays, np.arange(len(query_ids) + 1) * k)
    return pa.table(
        {
            "query_id": query_ids,
            "shard": query_table["shard"][: len(query_ids)],
            "cost": to_list_array(costs.ravel()),
            "id": to_list_array(vector_ids[top_indices].ravel()),
        }
    )


def _build_embedding_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the matching zero-padded embedding matrix."""
    ids = table["vec_id"].to_numpy()
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    components = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(ids), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _make_matmul(queries: np.ndarray, vectors: np.ndarray):
    """Return a function that scores a batch of queries against ``vectors``.

    Doubles are fastest but only exact for integers up to 2^53, so larger sums use Python integers.
    """
    vectors_t = vectors.T.astype(np.float64)
    max_l1_norm = np.abs(queries.astype(np.float64)).sum(axis=1).max(initial=0)
    if vectors.dtype.kind == "f":
        return lambda batch: np.nan_to_num(batch @ vectors_t, copy=False)
    if max_l1_norm * np.abs(vectors_t).max(initial=0) < 2.0**53:
        return lambda batch: batch.astype(np.float64) @ vectors_t
    exact_vectors_t = vectors.T.astype(object)
    return lambda batch: (
        (batch.astype(object) @ exact_vectors_t)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _select_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    top_k_mask = scores >= kth_scores
    excess_counts = top_k_mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_counts):
        tied_indices = np.flatnonzero(scores[row] == kth_scores[row])
        top_k_mask[row, tied_indices[-excess_counts[row] :]] = False
    return np.flatnonzero(top_k_mask).reshape(-1, k) % scores.shape[1]
