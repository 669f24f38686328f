"""Tests for distributed ranks, quantiles and connected components against single-node results."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from fundlens.operators import ranking
from fundlens.operators.components import connected_components
from fundlens.operators.quantiles import exact_quantiles
from tests.support import approx_rows, make_df, collect_tuples

QUANTILES = {"lowest": 0.0, "tail": 0.05, "middle": 0.5, "upper": 0.75, "highest": 1.0}

# Covers ties, close values in the same bucket, signed zeros and extreme magnitudes.
VALUES = st.one_of(
    st.sampled_from([0.0, -0.0, 1.0, 1.00001, 1.00002, -1.0, 1e-300]),
    st.floats(-1e15, 1e15),
)
GROUPED_VALUES = st.lists(
    st.tuples(st.sampled_from("aab"), VALUES), min_size=20, max_size=80
)

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)


def test_percentile_rank_averages_ties_and_is_null_for_null_values(spark):
    df = make_df(
        spark,
        "team string, value double",
        [("a", value) for value in (1, 2, 2, 3, None)],
    )
    ranked_df = ranking.with_percentile_rank(df, ["team"], "value")
    assert collect_tuples(ranked_df, "percentile_rank") == [
        (None,),
        (0.25,),
        (0.625,),
        (0.625,),
        (1.0,),
    ]


@HYPOTHESIS_SETTINGS
@given(GROUPED_VALUES)
def test_percentile_ranks_match_pandas(spark, rows):
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    ranked_df = ranking.with_percentile_rank(
        make_df(spark, "id int, team string, value double", indexed_rows),
        ["team"],
        "value",
    )
    expected = pd.DataFrame(rows).groupby(0)[1].rank(pct=True)
    assert collect_tuples(ranked_df, "id", "percentile_rank") == approx_rows(
        expected.items()
    )


@HYPOTHESIS_SETTINGS
@given(GROUPED_VALUES)
def test_exact_quantiles_match_numpy(spark, rows):
    with_nulls_df = make_df(
        spark, "team string, value double", [*rows, ("a", None), (None, 1.0)]
    )
    result_df = exact_quantiles(with_nulls_df, ["team"], "value", QUANTILES)
    expected = [
        (group_key, *np.quantile(values, list(QUANTILES.values())))
        for group_key, values in pd.DataFrame(rows).groupby(0)[1]
    ]
    assert collect_tuples(result_df) == approx_rows(expected)


def test_exact_quantiles_treat_weights_as_frequencies(spark):
    df = make_df(
        spark,
        "team string, value double, n int",
        [("a", 1, 3), ("a", 5, 1), ("a", 9, 2)],
    )
    result_df = exact_quantiles(df, ["team"], "value", QUANTILES, weight="n")
    expected = np.quantile([1, 1, 1, 5, 9, 9], list(QUANTILES.values()))
    assert collect_tuples(result_df) == approx_rows([("a", *expected)])


def test_exact_quantiles_refine_buckets_that_exceed_sort_limit(spark):
    values = [-5.0, *[1.0] * 40, *(1 + np.geomspace(1e-14, 1e-3, 157))]
    df = make_df(spark, "team string, value double", [("a", value) for value in values])
    result_df = exact_quantiles(df, ["team"], "value", QUANTILES, max_sorted_rows=3)
    expected = np.quantile(values, list(QUANTILES.values()))
    assert collect_tuples(result_df) == approx_rows([("a", *expected)], 1e-15)


def test_running_count_spans_range_partitions_and_resets_per_group(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).withColumn("large", col("id") >= 50)
    result_df = ranking.with_running_count(df, ["large"], [desc("id")])
    expected = [(n, 499 - n, 450) if n >= 50 else (n, 49 - n, 50) for n in range(500)]
    assert collect_tuples(result_df, "id", "preceding", "total") == expected


@pytest.mark.parametrize("shape", ["shuffled chain", "sparse graph"])
def test_connected_components_match_in_memory_reference(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 60)
    if shape == "shuffled chain":
        edges = list(zip(nodes, nodes[1:]))
    else:
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)] * 2

    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert collect_tuples(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == sorted(expected)
