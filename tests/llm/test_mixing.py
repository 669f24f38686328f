"""Tests for per-source size targets and pivotal sampling of copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg

from fundlens.llm import mixing, queries, statements
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_matches_duckdb,
    make_documents_df,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import approx_rows, make_df, collect_tuples

SIZES_SCHEMA = "source string, doc_id bigint, size bigint, n_rows bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        ratio = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows if row.size} <= {
            math.floor(ratio),
            math.ceil(ratio),
        }
        abs_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_weights_cycle_by_code_point_with_null_last(spark):
    sizes_df = make_df(
        spark, SIZES_SCHEMA, [(name,) for name in ["a", None, "😀", "B", "ｚ", "a"]]
    )
    weights = dict(collect_tuples(mixing.assign_cyclic_weights(sizes_df, (5, 2, 1))))
    assert weights == {"B": 5, "a": 2, "ｚ": 1, "😀": 5, None: 2}


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    source_sizes = {"a": 10, "b": 110, "c": 800, None: 70, "empty": 0, "unweighted": 10}
    sizes_df = make_df(
        spark,
        SIZES_SCHEMA,
        [(source, 1, size, 1) for source, size in source_sizes.items()],
    )
    weights = [
        ("a", 5.0),
        ("b", 2.0),
        ("c", 2.0),
        (None, 0.5),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    targets_df = mixing.compute_source_targets(
        sizes_df, make_df(spark, WEIGHTS_SCHEMA, weights)
    )
    assert collect_tuples(targets_df, "source", "target") == approx_rows(
        [
            (None, 128.0),
            ("a", 30.0),
            ("b", 330.0),
            ("c", 512.0),
            ("empty", 0),
            ("unweighted", 0),
        ]
    )


def test_multilevel_sampling_meets_targets_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["b"] * 200 + [None] * 150 + ["one"]
    rows = [
        (source, n, rng.choice([0, 1, 30, 31, 400]), 1)
        for n, source in enumerate(sources)
    ]
    sizes_df = make_df(spark, SIZES_SCHEMA, [*rows[:-1], ("one", 999, 9, 1)])
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (3, 4, 1))
    )
    plan_df = mixing.sample_copy_counts(sizes_df, targets_df, fan_in=5)
    assert_near_targets(plan_df)
    assert plan_df.count() == len(rows) and "Python" not in physical_plan(plan_df)
    assert collect_tuples(
        mixing.sample_copy_counts(sizes_df.repartition(5), targets_df, fan_in=5)
    ) == collect_tuples(plan_df)


def test_rounding_is_unbiased_for_documents_of_every_size(spark):
    sizes_df = make_df(
        spark, SIZES_SCHEMA, [("s", n, 10 ** (n % 3), 1) for n in range(12_000)]
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)]), share=1.3
    )
    mean_copies_df = (
        mixing.sample_copy_counts(sizes_df, targets_df)
        .groupBy("size")
        .agg(avg("copies"))
    )
    assert collect_tuples(mean_copies_df) == [
        (size, pytest.approx(1.3, abs=0.025)) for size in (1, 10, 100)
    ]


def test_mix_follows_plan_for_edge_case_rows(spark):
    rows = [(1, "a\tb\x0bc\xa0d", None, "a")] * 2 + [
        (None, "e", None, "a"),
        (2, None, None, "a"),
    ]
    rows += [(3, "w " * 100_000, None, None)]
    corpus_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "size", "copies", "target"
    )
    plan_df = queries.plan_source_mix(corpus_df)
    assert collect_tuples(plan_df, "doc_id", "size", "n_rows", "taken") == [
        (None, 1, 1, 3),
        (1, 3, 2, 18),
        (2, 0, 1, 0),
        (3, 100_000, 1, 100_000),
    ]
    mixed_df = mixing.apply_mix(corpus_df, plan_df)
    assert mixed_df.columns == [*corpus_df.columns, "copy"]
    assert Counter(collect_tuples(mixed_df, "doc_id")) == {(None,): 3, (1,): 6, (3,): 1}
    assert queries.plan_source_mix(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_and_meets_targets(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    assert_matches_duckdb(plan_df, statements.SOURCE_TARGETS_SQL, data_dir)
    assert_near_targets(plan_df)
