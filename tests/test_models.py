"""Tests for the ML models: accuracy on held-out data and behaviour on very small inputs."""

from datetime import timedelta
from itertools import filterfalse, islice

import numpy as np
from pyspark.sql.functions import col

from fundlens.analytics.investors import SIP_COLUMNS
from fundlens.data import FundData
from fundlens.models import clusters, lapse
from fundlens.queries import risk
from tests.support import (
    approx_rows,
    make_prices_df,
    run_sql_file,
    transactions,
    collect_tuples,
)

PURCHASES_SCHEMA = "investor_id bigint, amfi_code bigint, since date"


def test_risk_clusters_have_low_within_cluster_variance(spark, large_data_dir):
    funds = (
        risk.fund_risk_clusters(spark, large_data_dir)
        .toPandas()
        .sort_values("amfi_code")
    )
    expected = run_sql_file(large_data_dir, "risk_profiles")
    np.testing.assert_allclose(
        funds.iloc[:, :4], expected.sort_values("amfi_code"), atol=1e-12
    )

    profiles = funds[clusters.PROFILE_COLUMNS]
    scaled_features = (profiles - profiles.mean()) / profiles.std()
    centroids = scaled_features.groupby(funds["cluster"]).mean()
    squared_distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(funds)), funds["cluster"]]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == funds["cluster"]) >= 0.95
    assert squared_errors.sum() <= 0.35 * np.square(scaled_features.to_numpy()).sum()


def test_clustering_handles_small_and_empty_inputs(spark):
    profiles_df = clusters.risk_profiles(
        make_prices_df(spark, {1: [5] * 91, 2: [7] * 91, 3: [5] * 90})
    )
    assert collect_tuples(clusters.cluster_funds(profiles_df)) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]
    assert collect_tuples(clusters.cluster_funds(profiles_df.limit(0))) == []


def test_lapse_probabilities_ignore_transactions_after_cutoff(spark, data_dir):
    transactions_df = FundData(spark, data_dir).transactions(*SIP_COLUMNS, "amfi_code")
    history_df = transactions_df.where(col("transaction_date") <= lapse.LAPSE_CUTOFF)
    expected = collect_tuples(lapse.predict_lapses(history_df))
    assert collect_tuples(lapse.predict_lapses(transactions_df)) == approx_rows(
        expected, 1e-6
    )


def test_lapse_probability_defaults_to_half_without_training_labels(spark):
    last_payment_date = lapse.LAPSE_CUTOFF - timedelta(days=35)
    stale_payment = {
        "investor_id": 2,
        "transaction_date": last_payment_date - timedelta(days=1),
    }
    transactions_df = transactions(
        spark,
        *[{"transaction_date": last_payment_date, "amfi_code": None}, stale_payment] * 6
    )
    assert collect_tuples(lapse.predict_lapses(transactions_df)) == [
        (1, 6, last_payment_date, 0.5)
    ]


def assert_beats_popularity_baseline(recommendations_df, purchases):
    history = purchases[purchases["known"]]
    owned = history.groupby("investor_id")["amfi_code"].agg(set)
    held_out = (
        purchases.drop(history.index).groupby("investor_id")["amfi_code"].agg(set)
    )
    popular_funds = (
        history.groupby("amfi_code")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    by_investor = (
        recommendations_df.toPandas()
        .sort_values("suggestion_rank")
        .groupby("investor_id")
    )
    recommended = by_investor["amfi_code"].agg(set)
    assert recommended.index.tolist() == owned.index.tolist()
    assert by_investor["score"].is_monotonic_decreasing.all()
    assert all(
        len(funds - owned[investor_id]) == 3
        for investor_id, funds in recommended.items()
    )

    buyers = held_out.index.intersection(owned.index)
    hits = sum(
        bool(recommended[investor_id] & held_out[investor_id]) for investor_id in buyers
    )
    baseline = {
        investor_id: islice(
            filterfalse(owned[investor_id].__contains__, popular_funds), 3
        )
        for investor_id in buyers
    }
    assert (
        hits
        >= 1.2
        * sum(
            bool(held_out[investor_id].intersection(baseline[investor_id]))
            for investor_id in buyers
        )
        > 0
    )
