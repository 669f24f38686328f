"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import pytest

from fundlens.llm import queries, statements
from fundlens.llm.search import quantize, find_top_k_matches
from tests.llm.support import assert_matches_duckdb, with_conflicting_columns
from tests.support import approx_rows, collect_tuples


def make_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_knn(query_rows, corpus_rows, k):
    expected = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in corpus_rows
            if i != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(expected)


@pytest.mark.parametrize("tile_components", [60, 1 << 20])
def test_tiled_search_and_tree_merge_match_brute_force_with_ties_and_duplicates(
    spark, tile_components
):
    rng = random.Random(1)
    rows = [
        (n - 20, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))])
        for n in range(120)
    ]
    rows += [(n, [2, 2, 2]) for n in range(200, 260)]
    corpus_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "shard", "block", "score"
    )
    matches_df = find_top_k_matches(
        make_vectors_df(spark, rows[::5]),
        corpus_df,
        7,
        tile_components=tile_components,
        merge_fan_in=3,
    )
    assert collect_tuples(matches_df) == brute_force_knn(rows[::5], rows, 7)


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [0.5, 0.25]), (2, [-0.01, 1.0]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [-5.0, 0.0])], "double"
    )
    assert collect_tuples(find_top_k_matches(vectors_df, vectors_df)) == approx_rows(
        brute_force_knn(valid_rows, valid_rows, 20)
    )
    quantized_df = vectors_df.withColumn("embedding", quantize("embedding", 64))
    quantized_rows = [(1, [32, 16]), (2, [-1, 64]), (3, [0, 0])]
    assert collect_tuples(
        find_top_k_matches(quantized_df, quantized_df)
    ) == brute_force_knn(quantized_rows, quantized_rows, 20)


def test_scores_beyond_double_precision_are_exact_or_clipped(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    corpus_df = make_vectors_df(spark, [*rows, (4, [-(2**62), 0])])
    matches = collect_tuples(
        find_top_k_matches(make_vectors_df(spark, rows[:1]), corpus_df)
    )
    assert matches == [*brute_force_knn(rows[:1], rows, 20), (1, 3, 4, -(2**63) + 1)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        collect_tuples(find_top_k_matches(vectors_df, empty_df))
        == collect_tuples(find_top_k_matches(empty_df, vectors_df))
        == []
    )
    assert collect_tuples(
        find_top_k_matches(vectors_df, vectors_df, exclude_own_id=False)
    ) == [(1, 1, 1, 1)]


def test_query_matches_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_duckdb(result_df, statements.NEAREST_EMBEDDINGS_SQL, data_dir)
