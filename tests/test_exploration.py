"""Tests for the aggregations used in the exploratory charts."""

import math

from fundlens.analytics import exploration
from fundlens.sources import schemas
from tests.support import day, make_df, transactions, collect_tuples


def test_category_inflows_are_deduplicated_before_summing(spark):
    inflows = [("2024-01", "Cash", 5.0)] * 2 + [("2024-01", "Cash", -2.0)]
    inflows += [
        ("2024-02", "Cash", math.nan),
        ("2024-13", "Cash", 1.0),
        ("2024-01", None, 1.0),
    ]
    matrix_df = exploration.category_inflow_matrix(
        make_df(spark, schemas.CATEGORY_INFLOWS, inflows)
    )
    assert collect_tuples(matrix_df) == [("Cash", 2024, 3.0, *[None] * 11)]


def test_latest_month_is_flagged_even_with_null_inflow(spark):
    months = [("2024-02", None), ("2023-12", 9), ("2024-02", None)]
    trend_df = exploration.sip_inflow_trend(
        make_df(spark, schemas.MONTHLY_SIP_INFLOWS, months)
    )
    assert trend_df.collect() == [("2023-12", 9, False), ("2024-02", None, True)]


def test_time_weighted_aum_forward_fills_null_snapshots(spark):
    snapshots = [(day(0), "North", None, 10, 4), (day(2), "North", None, None, 6)] * 2
    aum_df = make_df(
        spark, schemas.AUM_BY_FUND_HOUSE, [*snapshots, (day(3), "North", None, 50, 6)]
    )
    assert collect_tuples(exploration.compute_time_weighted_aum(aum_df)) == [
        (2024, "North", 4, 20.0, 5.0)
    ]
    assert collect_tuples(exploration.aum_by_year(aum_df)) == [(2024, "North", 30.0)]


def test_amount_equal_to_iqr_fence_is_not_an_outlier(spark):
    amounts = [1, 20, 20, 20, 25, 30, 30, 45, 46]
    transactions_df = transactions(
        spark, *[{"age_group": "60+", "amount_inr": amount} for amount in amounts]
    )
    assert collect_tuples(exploration.sip_ticket_distribution(transactions_df)) == [
        ("60+", 9, 20, 25, 30, 20, 45, 2)
    ]


def test_capital_by_state_sorts_descending_without_normalizing_names(spark):
    states = ["Goa", "", "", "GOA", "GOA", "GOA", None]
    transactions_df = transactions(spark, *[{"state": state} for state in states])
    assert exploration.capital_by_state(transactions_df).collect() == [
        ("GOA", 300),
        ("", 200),
        ("Goa", 100),
    ]
