"""Tests for investor positions, look-through exposure, portfolio risk and returns."""

import random
from collections import defaultdict, deque
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fundlens.analytics import gains, money_weighted, portfolio_risk, positions
from fundlens.conventions import VALUATION_DATE
from fundlens.queries.positions import investor_xirr
from tests.support import (
    approx_rows,
    day,
    make_df,
    run_sql_file,
    transactions,
    collect_tuples,
)

POSITIONS_SCHEMA = "investor_id bigint, amfi_code bigint, market_value double"
CLOSING_PRICES_SCHEMA = "amfi_code bigint, nav double"


def test_market_value_is_zero_if_oversold_and_null_if_unpriced(spark):
    transactions_df = transactions(
        spark,
        {"units": 0.1},
        {"units": 0.2},
        {"transaction_date": date(2026, 1, 1)},
        {"units": None},
        {"investor_id": 2, "transaction_type": "sell"},
        {"investor_id": 3, "amfi_code": 9},
    )
    result_df = positions.compute_investor_positions(
        transactions_df, make_df(spark, CLOSING_PRICES_SCHEMA, [(1, 10.0)])
    )
    assert collect_tuples(result_df) == [
        (1, 1, 200.0, 0.0, 0.3, 3.0),
        (2, 1, 0.0, 100.0, -1.0, 0.0),
        (3, 9, 100.0, 0.0, 1.0, None),
    ]


def test_sector_exposure_counts_funds_without_holdings_in_total_only(spark):
    positions_df = make_df(
        spark, POSITIONS_SCHEMA, [(1, 1, 100), (1, 2, 200), (1, 3, 700), (2, 1, 0)]
    )
    portfolios_df = make_df(
        spark,
        "amfi_code bigint, sector string, weight_pct double",
        [(1, "Banks", 10), (1, "Banks", 20), (1, None, 70), (2, "Banks", 50)],
    )
    exposure_df = positions.compute_sector_exposure(positions_df, portfolios_df)
    assert collect_tuples(exposure_df) == approx_rows([(1, "Banks", 130, 0.13)])


@pytest.mark.parametrize("batch_size, part_size", [(1000, 100), (4, 2)])
def test_portfolio_var_is_independent_of_batch_and_part_size(
    spark, batch_size, part_size
):
    rng = np.random.default_rng(4)
    active_days_by_fund = {
        1: range(80),
        2: range(30, 80),
        3: range(10),
        4: range(60, 70),
        5: range(40),
    }
    returns = [
        (fund, day(n), rng.choice([0.0, rng.normal(0, 0.01)]))
        for fund, active_days in active_days_by_fund.items()
        for n in active_days
    ]
    funds_by_investor = {1: [1, 2, 3, 4, 5, 6], 2: [3, 4], 3: [2], 4: [6], 5: [1, 5, 6]}
    position_rows = [
        (investor_id, fund, 100.0 * investor_id + fund)
        for investor_id, funds in funds_by_investor.items()
        for fund in funds
    ]

    returns_matrix = pd.DataFrame(returns).pivot(index=1, columns=0, values=2)
    expected = []
    for investor_id, funds in funds_by_investor.items():
        market_values = pd.Series({fund: 100.0 * investor_id + fund for fund in funds})
        daily_pnl = (returns_matrix * market_values).sum(axis=1, min_count=1).dropna()
        if len(daily_pnl):
            value_at_risk = daily_pnl.quantile(0.05)
            expected.append(
                (
                    investor_id,
                    market_values.sum(),
                    value_at_risk,
                    daily_pnl[daily_pnl <= value_at_risk].mean(),
                )
            )

    result_df = portfolio_risk.compute_portfolio_value_at_risk(
        make_df(spark, POSITIONS_SCHEMA, position_rows),
        make_df(spark, "amfi_code bigint, date date, daily_return double", returns),
        batch_size,
        part_size,
    )
    assert collect_tuples(result_df) == approx_rows(expected)


def test_realised_gains_match_per_unit_fifo_reference(spark):
    rng = random.Random(6)
    rows = []
    expected = defaultdict(lambda: np.zeros(4))
    for investor_id in range(12):
        open_lots = deque()
        for transaction_date in [
            day(offset) for offset in (-500, -366, -365, -100, 0, 1, 200, 400)
        ]:
            for transaction_type in ("Lumpsum", "Redemption"):
                units, price = rng.choice([0, 0, 2, 3, 5, 8]), rng.randint(5, 20)
                transaction = {
                    "investor_id": investor_id,
                    "transaction_date": transaction_date,
                    "transaction_type": transaction_type,
                }
                rows.append(transaction | {"units": units, "amount_inr": units * price})
                if transaction_type == "Lumpsum":
                    open_lots += [(transaction_date, price)] * units
                    continue
                for purchase_date, cost in [
                    open_lots.popleft() for _ in range(min(units, len(open_lots)))
                ]:
                    long_term_gain = (
                        price - cost
                        if (transaction_date - purchase_date).days > 365
                        else 0
                    )
                    short_term_gain = price - cost - long_term_gain
                    expected[investor_id, 1, transaction_date.year] += (
                        1,
                        price,
                        short_term_gain,
                        long_term_gain,
                    )

    result_df = gains.compute_realised_gains(transactions(spark, *rows))
    assert collect_tuples(result_df) == approx_rows(
        (*key, *totals) for key, totals in expected.items()
    )


def test_xirr_of_simple_cash_flows(spark):
    def make_transaction(investor_id, days_ago, amount, **overrides):
        transaction_date = VALUATION_DATE - timedelta(days=days_ago)
        return {
            "investor_id": investor_id,
            "transaction_date": transaction_date,
            "amount_inr": amount,
        } | overrides

    transactions_df = transactions(
        spark,
        make_transaction(1, 1461, 100.0),
        make_transaction(2, 0, 100.0),
        make_transaction(3, 10, 1.0),
        make_transaction(4, 50, 100.0),
        make_transaction(4, 50, 100.0, transaction_type="sell"),
        make_transaction(5, 1461 * 400, 100.0),
        make_transaction(5, 1461 * 399, 146.41, transaction_type="sell"),
        make_transaction(6, 5, 100.0, amfi_code=9),
    )
    result_df = money_weighted.investor_xirr(
        transactions_df, make_df(spark, CLOSING_PRICES_SCHEMA, [(1, 146.41)])
    )
    assert collect_tuples(
        result_df, "investor_id", "transaction_count", "xirr"
    ) == approx_rows(
        [(1, 1, 0.1), (2, 1, None), (3, 1, None), (4, 2, None), (5, 2, 0.1)], 1e-8
    )


def test_xirr_gives_zero_npv_on_sample_data(spark, data_dir):
    expected = sorted(
        run_sql_file(data_dir, "position_cash_flows").itertuples(index=False)
    )
    actual = collect_tuples(investor_xirr(spark, data_dir))
    expected_positions = [
        (investor_id, fund, len(cash_flows), market_value)
        for investor_id, fund, market_value, _, cash_flows in expected
    ]
    assert [row[:4] for row in actual] == approx_rows(expected_positions)

    for (*_, rate), (_, _, market_value, days_ago, cash_flows) in zip(actual, expected):
        years = (max(days_ago) - np.array([*days_ago, 0])) / 365.25
        rate_bounds = np.array(
            [-0.99, 10] if rate is None else [rate - 1e-6, rate + 1e-6]
        )
        npv_at_lower, npv_at_upper = (
            np.array([*cash_flows, market_value]) @ (1 + rate_bounds) ** -years[:, None]
        )
        assert (np.sign(npv_at_lower) == np.sign(npv_at_upper)) == (rate is None)
