"""Tests for cleaning rules, the raw folder cleaning job and data quality reports."""

import logging
import math

import pyarrow.parquet as pq
import pytest

from fundlens.cleaning import funds, prices
from fundlens.cleaning.transactions import clean_transactions, deduplicate_transactions
from fundlens.errors import ConfigurationError
from fundlens.plans import cleaning, inspection
from fundlens.quality import violations
from fundlens.quality.price_feed import price_feed_health
from fundlens.quality.profile import profile_dataset
from fundlens.queries.preparation import profile_raw_datasets
from fundlens.sources import schemas
from fundlens.sources.csv_files import read_csv
from tests.support import (
    approx_rows,
    day,
    connect_duckdb,
    make_df,
    timestamp_at,
    make_prices_df,
    raw_transaction,
    collect_tuples,
    write_dataset,
)

DELIVERIES = [
    (1, day(0), 12.0, timestamp_at(1)),
    (1, day(0), 10.0, timestamp_at(2)),
    (1, day(0), 11.0, timestamp_at(2)),
    *[
        (1, day(0), invalid_nav, timestamp_at(3))
        for invalid_nav in (None, math.nan, math.inf, 0.0, -1.0)
    ],
    (1, day(2), 13.0, timestamp_at(0)),
    (1, day(2), 13.0, timestamp_at(4)),
    (None, day(0), 5.0, timestamp_at(0)),
    (2, None, 5.0, timestamp_at(0)),
]


def test_keeps_latest_valid_price_and_breaks_ties_by_highest_nav(spark):
    deliveries_df = make_df(spark, schemas.NAV_HISTORY, DELIVERIES)
    assert collect_tuples(prices.get_published_prices(deliveries_df)) == [
        (1, day(0), 11.0),
        (1, day(2), 13.0),
    ]
    assert collect_tuples(prices.get_latest_prices(deliveries_df, day(1))) == [
        (1, 11.0)
    ]
    conflicts_df = prices.find_conflicting_prices(
        prices.deduplicate_deliveries(deliveries_df)
    )
    assert collect_tuples(conflicts_df) == [(1, day(0), 3, 10.0, 12.0)]


def test_calendar_returns_are_zero_until_next_trading_day(spark):
    returns_df = prices.calendar_returns(
        make_prices_df(spark, {1: [100, None, None, 110]})
    )
    expected = zip(map(day, range(4)), [None, 0.0, 0.0, 0.1])
    assert collect_tuples(returns_df, "date", "daily_return") == approx_rows(expected)


def test_cleaning_keeps_duplicates_and_undated_rows_but_drops_invalid_amounts(spark):
    undated_row = raw_transaction(1, transaction_date="n/a")
    invalid_rows = [
        raw_transaction(3, amount_inr=amount)
        for amount in (0.0, -1.0, math.nan, math.inf, None)
    ]
    rows = [undated_row, undated_row, raw_transaction(2), *invalid_rows]
    raw_df = make_df(spark, schemas.INVESTOR_TRANSACTIONS, rows)
    cleaned_df = clean_transactions(raw_df)
    assert collect_tuples(cleaned_df, "transaction_id", "transaction_date") == [
        (1, None)
    ] * 2 + [(2, day(0))]
    assert collect_tuples(deduplicate_transactions(raw_df, "amount")) == [
        (1, 100.0),
        (2, 100.0),
    ]


def test_expense_ratio_bounds_are_inclusive(spark):
    ratios = [0.09, 0.1, 2.5, 2.51, math.nan, None]
    ratings_df = make_df(
        spark, "amfi_code bigint, expense_ratio_pct double", enumerate(ratios)
    )
    cleaned_df = funds.clean_rating_sheet(ratings_df)
    assert cleaned_df.columns == ["amfi_code", "expense_ratio", "expense_ratio_anomaly"]
    assert [row[2] for row in collect_tuples(cleaned_df)] == [1, 0, 0, 1, 0, 0]


def test_unparseable_returns_default_to_zero(spark):
    raw_returns = [" -1.5\t", "12.40%", "NaN", "", None]
    ratings_df = make_df(
        spark, "amfi_code bigint, return_3yr_pct string", enumerate(raw_returns)
    )
    cleaned_df = funds.clean_rating_sheet(ratings_df)
    assert cleaned_df.columns == ["amfi_code", "return_3y"]
    assert [row[1] for row in collect_tuples(cleaned_df)] == [-1.5, 0, 0, 0, 0]


def test_latest_snapshot_is_selected_before_weights_are_validated(spark):
    holdings_df = make_df(
        spark,
        "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double,"
        "sector string",
        [(1, day(0), "A", 5.0), (1, day(9), "B", math.nan), (2, day(0), "A", 5.0)] * 2,
    )
    assert collect_tuples(funds.get_current_portfolios(holdings_df), "amfi_code") == [
        (2,)
    ]
    assert collect_tuples(
        funds.get_current_portfolios(holdings_df, day(8)), "amfi_code"
    ) == [(1,), (2,)]


def test_clean_raw_folder_processes_each_dataset(spark, tmp_path, caplog):
    raw_dir = tmp_path / "raw"
    processed_dir = tmp_path / "processed"
    raw_dir.mkdir()
    (raw_dir / "02_nav_history.csv").write_text(
        "amfi_code,date,nav\n1,2024-01-05,10\n1,2024-01-05,11\n1,08-01-2024,12\n"
    )
    (raw_dir / "branches.csv").write_text(
        'Name,No.\n" Pune, East",007\n" Pune, East",007\n"",\n'
    )
    (raw_dir / "notes.txt").write_text("not a dataset")

    for _ in range(2):
        assert collect_tuples(
            cleaning.clean_raw_folder(spark, raw_dir, processed_dir)
        ) == [
            ("branches", "branches_cleaned", 3, 2),
            ("nav_history", "nav_history_cleaned", 3, 4),
        ]
    branches_df = read_csv(spark, str(processed_dir / "branches_cleaned.csv"))
    assert collect_tuples(branches_df) == [("", None), (" Pune, East", "007")]
    assert (
        spark.read.parquet(str(processed_dir / "price_conflicts.parquet")).count() == 1
    )
    assert "fund_master is missing" in caplog.text


def test_cleaning_counts_all_records_and_reports_parse_errors(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    records = [
        "2024-01-01,A,605000.0",
        '2024-01-01,"B,1',
        "2024-01-01,C,lots",
        "2024-01-01,D,",
    ]
    (tmp_path / "raw/aum_by_fund_house.csv").write_text(
        "\n".join(["date,fund_house,aum_crore", *records])
    )
    (tmp_path / "raw/blank.csv").touch()
    (tmp_path / "raw/tags.csv").write_text("tag,path\n#1,a\\\n")
    counts_df = cleaning.clean_raw_folder(spark, tmp_path / "raw", tmp_path)
    assert collect_tuples(counts_df, "rows_read", "rows_written") == [
        (0, 0),
        (1, 1),
        (4, 3),
    ]
    cleaned_df = read_csv(spark, str(tmp_path / "aum_by_fund_house_cleaned.csv"))
    assert collect_tuples(cleaned_df, "fund_house", "aum_crore") == [
        ("A", "605000"),
        ("C", None),
        ("D", None),
    ]
    errors_df = spark.read.parquet(str(tmp_path / "aum_by_fund_house_flaws.parquet"))
    assert collect_tuples(errors_df, "record", "reason") == [
        (records[1], "unclosed_quote"),
        (records[2], "unreadable_aum_crore"),
    ]


def test_clean_raw_folder_rejects_same_input_and_output_path(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        cleaning.clean_raw_folder(spark, str(tmp_path), f"{tmp_path.as_uri()}/")


def test_feed_health_reports_late_prices_gaps_stale_prices_and_jumps(spark):
    navs = {0: 10.0, 1: 10.1, 2: 10.1, 9: 10.1, 10: 101.0}
    rows = [(1, day(n), navs[n], timestamp_at(48)) for n in navs]
    redelivered_rows = [
        (1, day(2), 10.1, timestamp_at(999)),
        (1, day(10), 102.0, timestamp_at(999)),
    ]
    deduplicated_df = prices.deduplicate_deliveries(
        make_df(spark, schemas.NAV_HISTORY, rows + redelivered_rows)
    )
    assert collect_tuples(price_feed_health(deduplicated_df)) == [
        (1, day(10), 5, 2, 1, 7, 8, 1)
    ]


def test_profile_counts_missing_values_and_duplicates(spark):
    df = make_df(
        spark,
        "name string, number double",
        [(None, math.nan), (None, math.nan), ("", None), (" ", math.inf)],
    )
    assert collect_tuples(profile_dataset("odd", df)) == [
        ("odd", "name", 1, "string", 3, 4, 2, 1),
        ("odd", "number", 2, "double", 3, 4, 2, 1),
    ]
    empty_profile_df = profile_dataset("odd", df.limit(0))
    assert (
        collect_tuples(empty_profile_df, "missing_count", "row_count") == [(0, 0)] * 2
    )


def test_profiling_logs_samples_missing_values_duplicates_and_missing_datasets(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fundlens")
    raw_dir = write_dataset(tmp_path, schemas.NAV_HISTORY, DELIVERIES + DELIVERIES[:2])
    assert inspection.profile_raw_folder(spark, raw_dir).count() == 4
    assert caplog.text.count("nav_history sample") == 3
    assert "{'amfi_code': 1, 'date': 1, 'nav': 2}" in caplog.text
    assert "nav_history has 2 repeated rows" in caplog.text
    assert "benchmark_indices is missing" in caplog.text


def test_sample_data_profile_matches_brute_force(spark, small_data_dir):
    expected = []
    for layout in schemas.FLAT_DATASETS:
        table = pq.read_table(f"{small_data_dir}/{layout.name}.parquet")
        duplicate_count = len(table) - len(
            connect_duckdb(small_data_dir).view(layout.name).distinct()
        )
        for name, values in table.to_pydict().items():
            missing_count = sum(
                value is None or value == "" or value != value for value in values
            )
            expected.append(
                (layout.name, name, missing_count, len(table), duplicate_count)
            )
    profile_df = profile_raw_datasets(spark, small_data_dir)
    columns = ("dataset", "column_name", "missing_count", "row_count", "duplicate_rows")
    assert collect_tuples(profile_df, *columns) == sorted(expected)


def test_unknown_values_are_reported_with_lowest_ids(spark):
    rows = [(n, " Sell") for n in range(20, 0, -1)] + [
        (1, " Sell"),
        (30, None),
        (31, "SIP\t"),
    ]
    df = make_df(spark, "id bigint, kind string", rows)
    assert collect_tuples(
        violations.find_unknown_values(df, "id", {"kind": ["sip"]})
    ) == [
        ("kind", None, 1, [30]),
        ("kind", "Sell", 20, list(range(1, 11))),
    ]
    assert ("kind", "SIP\t", 1) in collect_tuples(violations.count_values(df, ["kind"]))


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = [
        (1, math.nan),
        (1, math.nan),
        (2, None),
        (2, 5.0),
        (3, 1.0),
        (None, 1.0),
        (None, 1.0),
    ]
    duplicates_df = violations.find_duplicate_keys(
        make_df(spark, "id bigint, nav double", rows), ["id"]
    )
    assert collect_tuples(duplicates_df) == [(1, 2, 1), (2, 2, 2)]
