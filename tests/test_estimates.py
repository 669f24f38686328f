"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd

from fundlens.analytics import estimates
from fundlens.queries import exploration, risk
from tests.support import day, run_sql_file, transactions, collect_tuples


def assert_rank_within_tolerance(
    values: pd.Series, estimate: float, quantile: float
) -> None:
    tolerance = 0.001 * len(values) + 1
    assert np.sum(values < estimate - 1e-12) <= quantile * len(values) + tolerance
    assert np.sum(values <= estimate + 1e-12) >= quantile * len(values) - tolerance


def test_sip_quartiles(spark, large_data_dir):
    sips = run_sql_file(large_data_dir, "transactions").query(
        "transaction_type == 'SIP'"
    )
    groups = sips.groupby("age_group")["amount"]
    actual = collect_tuples(
        exploration.approx_sip_ticket_quartiles(spark, large_data_dir)
    )
    assert [row[:2] for row in actual] == list(groups.size().items())
    for age_group, _, *quartiles in actual:
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_within_tolerance(
                groups.get_group(age_group), estimate, quantile
            )


def test_category_value_at_risk(spark, large_data_dir):
    groups = run_sql_file(large_data_dir, "pooled_returns").groupby(
        ["sub_category", "year"]
    )["r"]
    actual = collect_tuples(risk.approx_category_var(spark, large_data_dir))
    assert [(row[:2], row[2]) for row in actual] == list(groups.size().items())
    for sub_category, year, _, estimate in actual:
        assert_rank_within_tolerance(
            groups.get_group((sub_category, year)), estimate, 0.05
        )


def test_trailing_year_window_spans_calendar_months_not_rows(spark):
    transactions_df = transactions(
        spark,
        {"investor_id": 1, "transaction_date": day(0)},
        {"investor_id": 2, "transaction_date": day(350)},
        {"investor_id": 2, "transaction_date": day(370), "amfi_code": 2},
        {"investor_id": None},
    )
    assert collect_tuples(estimates.estimate_active_investors(transactions_df)) == [
        ("2024-01", 1, 1, 1, 1),
        ("2024-12", 1, 1, 2, 2),
        ("2025-01", 1, 1, 1, 3),
    ]
