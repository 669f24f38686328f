"""Tests for benchmarks, performance metrics, scores and peers, using hand-calculated cases."""

import numpy as np
import pytest

from fundlens.analytics import benchmarks, performance, scorecard
from fundlens.errors import ConstraintError, MissingInputError
from fundlens.plans import scoring
from fundlens.sources.csv_files import read_csv
from fundlens.sources.schemas import BENCHMARK_INDICES, FUND_MASTER
from tests.support import (
    approx_rows,
    day,
    make_df,
    make_prices_df,
    collect_tuples,
    write_dataset,
)

INDEX_RETURNS = np.random.default_rng(0).normal(0, 0.01, 30)


def returns_to_prices(returns) -> list[float]:
    return list(100 * np.cumprod([1, *(1 + np.asarray(returns))]))


def make_index_rows(**closes_by_index) -> list[tuple]:
    return [
        (day(offset), name, close)
        for name, closes in closes_by_index.items()
        for offset, close in enumerate(closes)
    ]


def metrics_of(spark, navs_by_fund, **closes_by_index):
    index_returns_df = benchmarks.compute_benchmark_returns(
        make_df(spark, BENCHMARK_INDICES, make_index_rows(**closes_by_index))
    )
    aligned_df = benchmarks.align_with_benchmarks(
        make_prices_df(spark, navs_by_fund), index_returns_df
    )
    master_df = make_df(spark, FUND_MASTER, [(fund,) for fund in navs_by_fund] * 2)
    return {
        row.amfi_code: row
        for row in performance.compute_fund_metrics(aligned_df, master_df).collect()
    }


def test_benchmark_returns_use_forward_filled_closes(spark):
    rows = make_index_rows(
        NIFTY50=[100, None, 110], CRISIL_GILT=[-1, 50], OTHER=[1, 1, 1, 1]
    )
    assert collect_tuples(
        benchmarks.compute_benchmark_returns(make_df(spark, BENCHMARK_INDICES, rows))
    ) == approx_rows(
        [
            (day(0), 100, None, None, None),
            (day(1), None, 50, 0, None),
            (day(2), 110, None, 0.1, 0),
            (day(3), None, None, 0, 0),
        ]
    )


def test_benchmark_export_pivots_closes_and_rejects_conflicts(spark, tmp_path):
    rows = make_index_rows(NIFTY50=[100.0], nifty50=[1.0], **{"S&P.500": [7.0]}) * 2
    scoring.export_benchmarks(
        spark, write_dataset(tmp_path, BENCHMARK_INDICES, rows), tmp_path
    )
    closes_df = read_csv(spark, str(tmp_path / "index_closes.csv"))
    assert closes_df.columns == ["date", "NIFTY50", "S&P.500", "nifty50_"]
    assert collect_tuples(closes_df) == [("2024-01-01", "100.0", "7.0", "1.0")]

    raw_dir = write_dataset(
        tmp_path / "bad", BENCHMARK_INDICES, rows + make_index_rows(NIFTY50=[101.0])
    )
    with pytest.raises(ConstraintError, match="NIFTY50"):
        scoring.export_benchmarks(spark, raw_dir, tmp_path)


def test_regression_recovers_known_alpha_and_beta(spark):
    index_closes = returns_to_prices(INDEX_RETURNS)
    navs_by_fund = {1: returns_to_prices(0.001 + 2 * INDEX_RETURNS), 2: index_closes}
    metrics = metrics_of(
        spark, navs_by_fund, NIFTY50=index_closes, CRISIL_GILT=index_closes
    )
    assert (metrics[1].alpha, metrics[1].beta) == pytest.approx((0.252, 2))
    assert (metrics[2].beta, metrics[2].tracking_error) == pytest.approx((1, 0))

    excess_return = INDEX_RETURNS.mean() - 0.065 / 252
    losses = INDEX_RETURNS[INDEX_RETURNS < 0]
    assert metrics[2].sharpe_ratio == pytest.approx(
        excess_return / INDEX_RETURNS.std(ddof=1) * 252**0.5
    )
    assert metrics[2].sortino_ratio == pytest.approx(
        excess_return / losses.std(ddof=1) * 252**0.5
    )
    assert metrics[2].cagr == pytest.approx(
        (index_closes[30] / index_closes[1]) ** (365.25 / 29) - 1
    )


def test_metrics_handle_short_history_constant_nav_and_single_loss(spark):
    navs_by_fund = {1: [10] * 10, 2: [10] * 11, 3: [99] + list(range(10, 21))}
    metrics = metrics_of(spark, navs_by_fund, CRISIL_GILT=[100] * 12)
    assert set(metrics) == {2, 3}
    assert (metrics[2].sharpe_ratio, metrics[2].beta, metrics[2].tracking_error) == (
        0,
        None,
        None,
    )
    assert (metrics[3].sortino_ratio, metrics[3].max_drawdown) == (0, 0)


def test_max_drawdown_reports_earliest_trough_on_ties(spark):
    prices_df = make_prices_df(spark, {1: [100, 120, 90, 120, 90], 2: [1, 2], 3: [5]})
    assert collect_tuples(performance.compute_max_drawdown(prices_df)) == [
        (1, -0.25, day(2)),
        (2, 0.0, day(0)),
        (3, 0.0, None),
    ]


def test_drawdown_episodes_end_on_recovery_and_exclude_shallow_drawdowns(spark):
    prices_df = make_prices_df(spark, {1: [100, 99, 120, 90, 119, 120, 60, None, 61]})
    assert collect_tuples(performance.drawdown_episodes(prices_df)) == [
        (1, day(2), day(3), day(5), -0.25, 3),
        (1, day(5), day(6), None, -0.5, 3),
    ]


def test_trailing_returns_use_as_of_prices_and_annualise_long_horizons(spark):
    rows = [
        (1, day(-800), 100),
        (1, day(-40), 110),
        (1, day(-1), 121),
        (1, day(1), 999),
    ]
    prices_df = make_df(
        spark, "amfi_code bigint, date date, nav double", rows + [(2, day(0), 5)]
    )
    result_df = performance.compute_trailing_returns(
        prices_df, day(0), {"month": 1, "two_years": 24}
    )
    assert collect_tuples(result_df) == approx_rows(
        [(1, day(-1), 0.1, 0.1), (2, day(0), None, None)]
    )


def test_trailing_return_is_null_for_horizon_without_prices(spark):
    rows = [(1, day(-800), 100), (1, day(-40), 121)]
    prices_df = make_df(spark, "amfi_code bigint, date date, nav double", rows)
    result_df = performance.compute_trailing_returns(
        prices_df, day(0), {"month": 1, "two_years": 24}
    )
    assert collect_tuples(result_df) == approx_rows([(1, day(-40), None, 0.1)])


def test_cagr_is_annualised_by_trading_days(spark):
    prices_df = make_prices_df(spark, {1: [100] * 504 + [None, 121], 2: [5]})
    cagr_df = performance.compute_trading_day_cagr(prices_df)
    assert collect_tuples(cagr_df) == approx_rows(
        [(1, 100, 121, 504, 0.1), (2, 5, 5, 0, 0)]
    )


def test_score_favours_low_expense_ratio_and_is_null_if_a_metric_is_missing(spark):
    metrics_df = make_df(
        spark,
        "amfi_code bigint, cagr double, sharpe_ratio double, alpha double,"
        "expense_ratio_pct double, max_drawdown double, scheme_name string, sortino_ratio double",
        [
            (1, 0.3, 2, 0.2, 0.5, -0.1),
            (2, 0.1 + 0.2, 1, 0.1, 1.5, -0.2),
            (3, 0, 0, None, 2, -0.3),
        ],
    )
    tied_cagr_score = 30 * 2.5 / 3
    assert collect_tuples(
        scorecard.score_funds(metrics_df), "amfi_code", "composite_score"
    ) == approx_rows(
        [
            (1, tied_cagr_score + 70),
            (2, tied_cagr_score + 50 * 2 / 3 + 20 / 2),
            (3, None),
        ]
    )


def test_peers_are_ordered_by_score_then_expense_ratio_and_exclude_the_target(spark):
    funds = [
        (1, 90, 1.0, "A"),
        (2, 80, None, "A"),
        (3, 80, 2.0, "A"),
        (4, None, 0.1, "A"),
    ]
    funds += [(5, 99, 1.0, "B"), (6, 99, 1.0, None), (7, 98, 1.0, None)]
    candidates_df = make_df(
        spark,
        "amfi_code bigint, composite_score double, expense_ratio_pct double, category string,"
        "scheme_name string",
        funds,
    )

    def collect_peers(**options):
        peers_df = scorecard.recommend_peers(candidates_df, candidates_df, **options)
        return collect_tuples(peers_df, "target_amfi", "peer_rank", "amfi_code")

    assert collect_peers(count=1) == [(1, 1, 3), (2, 1, 1), (3, 1, 1), (4, 1, 1)]
    assert collect_peers(count=9, target=1) == [(1, 1, 3), (1, 2, 2), (1, 3, 4)]
    assert collect_peers(target=404) == []


def test_recommend_peers_raises_if_scorecard_is_missing(
    spark, small_data_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="fund_scorecard"):
        scoring.recommend_peers(spark, small_data_dir, tmp_path)
