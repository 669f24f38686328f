"""Tests for investor behaviour and fund flow analytics, using hand-calculated cases."""

from datetime import date

from fundlens.analytics import flows, investors
from fundlens.warehouse.rows import dim_date
from fundlens.warehouse.schema import DIM_FUND
from tests.support import approx_rows, day, make_df, transactions, collect_tuples


def make_transaction(investor_id, transaction_date, **overrides) -> dict:
    return {
        "investor_id": investor_id,
        "transaction_date": transaction_date,
    } | overrides


def mid_month_date(month_offset: int) -> date:
    return date(2023 + month_offset // 12, month_offset % 12 + 1, 15)


def test_cohorts_include_later_and_undated_transactions(spark):
    transactions_df = transactions(
        spark,
        make_transaction(1, date(2022, 5, 1)),
        make_transaction(1, date(2023, 5, 1), transaction_type="sell", amount_inr=40.0),
        make_transaction(1, None, amount_inr=200.0),
        make_transaction(2, date(2023, 5, 1), transaction_type="Lumpsum"),
        make_transaction(3, None),
        make_transaction(None, date(2021, 5, 1)),
    )
    assert collect_tuples(investors.investor_cohorts(transactions_df)) == [
        (2022, 150.0, 340.0),
        (2023, None, 100.0),
    ]


def test_sip_status_at_gap_and_payment_count_thresholds(spark):
    plans = {1: (6, 35), 2: (6, 36), 3: (5, 99)}
    sips = [
        make_transaction(investor_id, day(n * gap))
        for investor_id, (count, gap) in plans.items()
        for n in range(count)
    ]
    transactions_df = transactions(spark, *sips)
    assert collect_tuples(investors.sip_continuity(transactions_df)) == [
        (1, 6, 35, "Active"),
        (2, 6, 36, "At-Risk"),
    ]
    assert collect_tuples(investors.compute_sip_status(transactions_df))[2] == (
        3,
        5,
        day(396),
        None,
        "New",
    )


def test_sip_gaps_order_same_day_payments_by_transaction_id(spark):
    transactions_df = transactions(
        spark,
        make_transaction(1, day(9)),
        make_transaction(1, day(2)),
        make_transaction(1, day(9)),
        make_transaction(1, day(2)),
        make_transaction(2, day(5)),
    )
    assert collect_tuples(
        investors.compute_sip_gaps(transactions_df),
        "transaction_id",
        "prev_date",
        "gap_days",
    ) == [
        (1, day(2), 7),
        (2, None, None),
        (3, day(9), 0),
        (4, day(2), 0),
        (5, None, None),
    ]


def test_one_missed_month_ends_a_streak(spark):
    months = [*range(8, 14), 13, *range(15, 20), *range(21, 28)]
    transactions_df = transactions(
        spark,
        *[make_transaction(1, mid_month_date(month_offset)) for month_offset in months]
    )
    assert collect_tuples(investors.find_sip_streaks(transactions_df)) == [
        (1, "2023-09", "2024-02", 6, 7, 700.0),
        (1, "2024-10", "2025-04", 7, 7, 700.0),
    ]


def test_cohort_retention_counts_reactivated_investors(spark):
    transactions_df = transactions(
        spark,
        *[make_transaction(1, mid_month_date(n)) for n in (11, 11, 13)],
        make_transaction(2, mid_month_date(11))
    )
    assert collect_tuples(investors.compute_cohort_retention(transactions_df)) == [
        ("2023-12", 0, 2, 2, 1.0),
        ("2023-12", 2, 1, 2, 0.5),
    ]


def test_yoy_sip_growth_requires_same_month_in_previous_year(spark):
    transactions_df = transactions(
        spark,
        make_transaction(1, mid_month_date(0)),
        make_transaction(1, mid_month_date(12)),
        make_transaction(None, mid_month_date(12)),
        make_transaction(2, mid_month_date(36)),
    )
    assert collect_tuples(flows.compute_sip_growth(transactions_df)) == approx_rows(
        [
            ("2023-01", 100, 1, 1, None),
            ("2024-01", 200, 1, 0, 100),
            ("2026-01", 100, 1, 1, None),
        ]
    )


def test_cumulative_net_flow_carries_over_empty_months(spark):
    transactions_df = transactions(
        spark,
        make_transaction(1, mid_month_date(0), amount_inr=0.1),
        make_transaction(1, mid_month_date(0), amount_inr=0.2),
        make_transaction(1, mid_month_date(5), transaction_type="Redemption"),
    )
    assert collect_tuples(flows.compute_monthly_net_flows(transactions_df)) == [
        (1, "2023-01", 0.3, 0.0, 0.3, 0.3),
        (1, "2023-06", 0.0, 100.0, -100.0, -99.7),
    ]


def test_rollup_depth_distinguishes_subtotal_from_null_category(spark):
    funds_df = make_df(
        spark, DIM_FUND, [(1, "North", "One", None), (2, "South", "Two", None)]
    )
    transactions_df = transactions(
        spark,
        make_transaction(1, day(0)),
        make_transaction(1, day(0), amfi_code=2),
        make_transaction(2, date(2019, 12, 31)),
    )
    rollup_df = flows.roll_up_flows(transactions_df, funds_df, dim_date(spark))
    assert [row[:6] for row in collect_tuples(rollup_df)] == [
        (0, None, None, None, 2, 1),
        (1, 2024, None, None, 2, 1),
        (2, 2024, None, None, 2, 1),
        (3, 2024, None, "North", 1, 1),
        (3, 2024, None, "South", 1, 1),
    ]
