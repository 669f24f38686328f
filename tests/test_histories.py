"""Tests for point-in-time correctness of scores, AUM and investor addresses."""

from datetime import date

import pytest
from pyspark.sql.functions import col, dayofmonth, lit

from fundlens.analytics import (
    assets,
    backtest,
    benchmarks,
    comparisons,
    performance,
    regions,
)
from fundlens.analytics.scorecard import score_funds
from fundlens.cleaning.prices import get_published_prices
from fundlens.data import FundData
from fundlens.runtime import materialize
from fundlens.sources import schemas
from tests.support import (
    approx_rows,
    day,
    make_df,
    timestamp_at,
    transactions,
    collect_tuples,
)


def test_backtest_matches_point_in_time_scorecard_despite_restatements(
    spark, small_data_dir
):
    data = FundData(spark, small_data_dir)
    cutoff = date(2023, 12, 31)
    deliveries_df = data.read(schemas.NAV_HISTORY)
    as_of_df = deliveries_df.filter(
        (col("date") <= cutoff) & (col("fetched_at") < timestamp_at(0))
    )
    index_returns_df = benchmarks.compute_benchmark_returns(
        data.indices().filter(col("date") <= cutoff)
    )
    aligned_df = benchmarks.align_with_benchmarks(
        get_published_prices(as_of_df), index_returns_df
    )
    scores_df = score_funds(
        materialize(performance.compute_fund_metrics(aligned_df, data.master()))
    )

    restated_df = as_of_df.withColumns(
        {"nav": dayofmonth("date"), "fetched_at": lit(timestamp_at(0))}
    )
    result_df = backtest.backtest_scorecard(
        deliveries_df.union(restated_df),
        data.indices(),
        data.master(),
        cutoff,
        date(2024, 3, 31),
    )
    assert collect_tuples(
        result_df.filter(col("cutoff_date") == cutoff), "amfi_code", "composite_score"
    ) == (
        approx_rows(
            collect_tuples(scores_df.select("amfi_code", "composite_score").dropna())
        )
    )


def test_aum_history_starts_at_first_price_and_forward_fills_inactive_months(spark):
    transactions_df = transactions(
        spark,
        {"transaction_date": day(-400), "units": 10.0},
        {"transaction_date": day(65), "transaction_type": "sell", "units": 12.0},
        {"transaction_date": day(65), "investor_id": None},
    )
    prices = [
        (1, day(5), 9.0, timestamp_at(0)),
        (1, day(5), 8.0, timestamp_at(1)),
        (1, day(95), 11.0),
    ]
    result_df = assets.compute_aum_history(
        transactions_df, make_df(spark, schemas.NAV_HISTORY, prices), date(2024, 5, 31)
    )
    assert collect_tuples(result_df.drop("amfi_code")) == [
        (date(2024, 1, 31), 10, 80, 0, None),
        (date(2024, 2, 29), 10, 80, 0, 0),
        (date(2024, 3, 31), -2, -16, -100, 4),
        (date(2024, 4, 30), -2, -22, 0, -6),
        (date(2024, 5, 31), -2, -22, 0, 0),
    ]


def test_transaction_is_counted_once_using_address_as_of_transaction_date(spark):
    dates = [None, day(-1), day(0), day(9), day(10), day(20)]
    transactions_df = transactions(
        spark, {"investor_id": None}, *({"transaction_date": d} for d in dates)
    )
    address_changes = [
        (1, 1, 2, day(0)),
        (2, 1, 1, day(0)),
        (3, 1, 2, day(10)),
        (4, 1, None, day(20)),
    ]
    addresses_df = make_df(
        spark, schemas.INVESTOR_ADDRESSES, address_changes * 2 + [(5, 1, 1, None)]
    )
    cities_df = make_df(
        spark, schemas.CITIES, [(1, "A", "S", "T30"), (2, "B", "S", "B30")] * 2
    )
    assert collect_tuples(
        regions.aggregate_capital_by_city_tier(transactions_df, addresses_df, cities_df)
    ) == [
        (tier, count, 100 * count, pytest.approx(100 * count / 7))
        for tier, count in [("B30", 1), ("T30", 2), ("Unknown", 4)]
    ]


def test_comparison_ranks_tie_at_eight_decimals_and_exclude_nulls(spark):
    values = [("a", 0.3), ("b", 0.1 + 0.2), ("c", 0.2), ("d", None)]
    result_df = comparisons.rank_comparisons(
        {"some": make_df(spark, "subject string, value double", values)}
    )
    assert collect_tuples(result_df, "subject", "value_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]
