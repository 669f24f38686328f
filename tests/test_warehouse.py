"""Tests for loading, validating and updating the star schema. All inputs are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from fundlens.errors import ConstraintError, MissingInputError, ReconciliationError
from fundlens.plans import loading, updating
from fundlens.sources import schemas, storage
from fundlens.warehouse import rows, schema, store
from fundlens.warehouse.schema import FACT_NAV, FACT_TRANSACTIONS
from tests.support import (
    day,
    make_df,
    timestamp_at,
    raw_transaction,
    collect_tuples,
    write_dataset,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return store.Warehouse(spark, tmp_path / "warehouse")


def make_fact_transactions(spark, *transaction_ids):
    raw_df = make_df(
        spark, schemas.INVESTOR_TRANSACTIONS, map(raw_transaction, transaction_ids)
    )
    return rows.fact_transactions(raw_df)


def inject_failure_before_publish(patch, batch_label=""):
    """Fail the job after it writes the batch with this label but before it commits."""
    original_create_marker = storage.create_marker

    def create_marker_or_fail(spark, marker_path):
        if marker_path.endswith(batch_label):
            raise InterruptedError
        original_create_marker(spark, marker_path)

    patch.setattr(storage, "create_marker", create_marker_or_fail)


def test_dim_date_covers_seven_years(spark):
    date_rows = collect_tuples(rows.dim_date(spark))
    assert len(date_rows) == 2557
    assert date_rows[59] == (date(2020, 2, 29), 2020, 2, "February", 1, "Saturday")


def test_surrogate_keys_are_unique_and_deterministic_for_any_fund_code(spark):
    amfi_codes = [0, 700123, -5, 2**63 - 1, 2**63 // 10**8]
    nav_rows = [(code, day(offset), 1.0) for code in amfi_codes for offset in (0, 93)]
    fact_rows = collect_tuples(
        rows.fact_nav(make_df(spark, schemas.NAV_HISTORY, nav_rows))
    )
    subset_rows = collect_tuples(
        rows.fact_nav(make_df(spark, schemas.NAV_HISTORY, nav_rows[:2:-1]))
    )
    assert len({row[0] for row in fact_rows}) == len(nav_rows)
    assert set(subset_rows) < set(fact_rows)
    assert (70012320240403, 700123, date(2024, 4, 3), 1.0) in fact_rows


def test_constraint_violations_are_reported_and_abort_write(spark, warehouse):
    valid_row = {"transaction_type": "SIP", "amount": 1.0, "kyc_status": "Yes"}
    input_rows = [
        valid_row | {"transaction_id": n, "transaction_type": "swap"} for n in range(30)
    ]
    input_rows += [valid_row | {"transaction_id": 50}] * 2 + [
        valid_row | {"transaction_id": 51, "amount": None}
    ]
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.replace(
            FACT_TRANSACTIONS, make_df(spark, FACT_TRANSACTIONS, input_rows)
        )

    message = str(exc_info.value)
    assert message.count("'transaction_type': 'swap'") == 10
    assert "amount is null" in message and "transaction_id repeats" in message
    assert "Values seen in transaction_type: ['swap', 'SIP']" in message
    with pytest.raises(MissingInputError):
        warehouse.read(FACT_TRANSACTIONS)


@pytest.mark.parametrize(
    "difference", [{"fund_manager": "Someone else"}, {"fund_house": None}]
)
def test_conflicting_rows_for_same_fund_are_rejected(spark, warehouse, difference):
    fund = {"amfi_code": 1, "fund_house": "House", "scheme_name": "Fund"}
    fund_master_df = make_df(spark, schemas.FUND_MASTER, [fund, fund | difference])
    with pytest.raises(ConstraintError, match="amfi_code repeats"):
        warehouse.replace(schema.DIM_FUND, rows.dim_fund(fund_master_df))


def test_conflicting_rows_for_same_transaction_are_rejected(spark, warehouse):
    input_rows = [
        raw_transaction(1),
        raw_transaction(1, units=None),
        raw_transaction(2),
    ]
    transactions_df = rows.fact_transactions(
        make_df(spark, schemas.INVESTOR_TRANSACTIONS, input_rows)
    )
    with pytest.raises(ConstraintError, match="transaction_id repeats"):
        warehouse.replace(FACT_TRANSACTIONS, transactions_df)


def test_high_cardinality_violation_writes_all_distinct_values(spark, warehouse):
    input_rows = [
        {"transaction_id": n, "transaction_type": f"type {n}"} for n in range(80)
    ]
    with pytest.raises(ConstraintError, match="all 80 are in") as exc_info:
        warehouse.replace(
            FACT_TRANSACTIONS, make_df(spark, FACT_TRANSACTIONS, input_rows)
        )
    report_dir = str(exc_info.value).split("all 80 are in ")[1].split()[0]
    assert spark.read.parquet(f"{report_dir}/transaction_type.parquet").count() == 80


def test_small_merge_prunes_unaffected_buckets(spark, warehouse):
    warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 1, 2, 5 << 20))
    [other_bucket_file] = Path(warehouse.path).glob("**/_bucket=5/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    other_bucket_file.write_bytes(b"unreadable")
    assert collect_tuples(
        warehouse.merge(FACT_TRANSACTIONS, make_fact_transactions(spark, 2, 3))
    ) == [(2, False), (3, True)]


def test_row_count_mismatch_leaves_table_unchanged(spark, warehouse, monkeypatch):
    warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 1))
    monkeypatch.setattr(store, "validate", lambda df, spec: 5)
    with pytest.raises(ReconciliationError, match="5 rows offered, 2 stored"):
        warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 2, 3))
    assert collect_tuples(warehouse.read(FACT_TRANSACTIONS), "transaction_id") == [(1,)]


def test_missing_inputs_produce_queryable_empty_tables(
    spark, warehouse, tmp_path, caplog
):
    (tmp_path / "investor_transactions.csv").write_text(
        "Transaction_Id, AMFI ,transaction_date,transaction_type,amt\n"
        "1,9,1-2-2019,sell,5\n1,9,1-2-2019,sell,5\n2,,,sip,7\n3,9,1-2-2024,sip,N/A\n"
    )
    assert collect_tuples(loading.load_warehouse(spark, tmp_path, warehouse.path)) == [
        ("dim_date", 2557, 0, 2557),
        *[
            (name, 0, 0, 0)
            for name in ("dim_fund", "fact_aum", "fact_nav", "fact_performance")
        ],
        ("fact_transactions", 3, 1, 2),
    ]
    assert "nav_history is missing" in caplog.text
    query = "SELECT sum(amount), (SELECT count(*) FROM fact_nav) FROM fact_transactions"
    assert collect_tuples(loading.query_warehouse(spark, warehouse.path, query)) == [
        (12.0, 0)
    ]
    assert collect_tuples(loading.check_foreign_keys(spark, warehouse.path)) == [
        ("fact_transactions", "amfi_code", "9", 1),
        ("fact_transactions", "transaction_date", "2019-02-01", 1),
    ]


def test_invalid_raw_path_does_not_truncate_warehouse(spark, warehouse, tmp_path):
    warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 1))
    with pytest.raises(MissingInputError):
        loading.load_warehouse(spark, tmp_path / "mistyped", warehouse.path)
    assert warehouse.read(FACT_TRANSACTIONS).count() == 1


def test_backfill_is_resumable_and_idempotent(
    spark, warehouse, tmp_path, monkeypatch, setting
):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    input_rows = [
        raw_transaction(1, received_at=timestamp_at(-0.001)),
        raw_transaction(2),
        raw_transaction(2),
        raw_transaction(3),
        raw_transaction(4, received_at=timestamp_at(24 * 400), amount_inr=0.0),
    ]
    raw_dir = write_dataset(tmp_path, schemas.INVESTOR_TRANSACTIONS, input_rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "2024")
        updating.backfill_transactions(spark, raw_dir, warehouse.path)
    assert warehouse.read(FACT_TRANSACTIONS).count() == 1

    for _ in range(2):
        audit_df = updating.backfill_transactions(spark, raw_dir, warehouse.path)
        assert collect_tuples(audit_df) == [
            (2023, 1, 1, 1),
            (2024, 3, 2, 3),
            (2025, 1, 0, 3),
        ]
    assert collect_tuples(warehouse.read(FACT_TRANSACTIONS)) == collect_tuples(
        make_fact_transactions(spark, 1, 2, 3)
    )

    warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 1, 2))
    audit_df = updating.backfill_transactions(spark, raw_dir, warehouse.path)
    assert collect_tuples(audit_df) == [
        (2023, 1, 0, 2),
        (2024, 3, 1, 3),
        (2025, 1, 0, 3),
    ]


def test_reappending_batch_inserts_only_new_rows(spark, warehouse):
    assert (
        warehouse.append(FACT_TRANSACTIONS, make_fact_transactions(spark, 1, 2), "2024")
        == 2
    )
    assert (
        warehouse.append(
            FACT_TRANSACTIONS, make_fact_transactions(spark, 1, 2, 3), "2024"
        )
        == 1
    )
    assert warehouse.read(FACT_TRANSACTIONS).count() == 3


def test_merge_corrections_upserts_full_rows_atomically(
    spark, warehouse, tmp_path, monkeypatch
):
    header = "transaction_id,transaction_type,amount\n"
    correction_files = [
        (
            1,
            "late.csv",
            timestamp_at(9),
            header + "2,sip,20\n2,redemption,21\n3,sip,30\n",
        ),
        (2, "early.csv", timestamp_at(1), header + "2,sip,22\n1,sell,10\n,sip,5\n"),
    ]
    raw_dir = write_dataset(tmp_path, schemas.TRANSACTION_FILES, correction_files)
    warehouse.replace(FACT_TRANSACTIONS, make_fact_transactions(spark, 1, 2))

    def run_merge():
        return updating.merge_corrections(
            spark, raw_dir, warehouse.path, tmp_path / "quarantine"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch)
        run_merge()
    assert collect_tuples(warehouse.read(FACT_TRANSACTIONS)) == collect_tuples(
        make_fact_transactions(spark, 1, 2)
    )

    merged_df = run_merge()
    assert collect_tuples(
        merged_df, "transaction_id", "investor_id", "amount", "action"
    ) == [
        (1, 1, 100.0, "kept"),
        (2, None, 21.0, "replaced"),
        (3, None, 30.0, "inserted"),
    ]
    assert collect_tuples(run_merge().drop("action")) == collect_tuples(
        merged_df.drop("action")
    )
    rejected_df = spark.read.parquet(
        str(tmp_path / "quarantine/refused_changes.parquet")
    )
    assert collect_tuples(rejected_df, "line_no", "reason") == [
        (3, "unknown_type"),
        (4, "no_transaction_id"),
    ]


def test_refresh_prices_upserts_fetched_navs(spark, warehouse, tmp_path):
    existing_rows = [(1, day(offset), 10.0, timestamp_at(99)) for offset in range(3)]
    warehouse.replace(
        FACT_NAV, rows.fact_nav(make_df(spark, schemas.NAV_HISTORY, existing_rows))
    )
    nav_entries = [
        ("2-1-2024", "10.00"),
        ("3-1-2024", "8"),
        ("3-1-2024", "9"),
        ("4-1-2024", "11"),
    ]
    nav_entries += [("31-2-2024", "12"), ("1-1-2024", "N.A.")]
    payload = json.dumps(
        {"data": [{"date": date_str, "nav": nav} for date_str, nav in nav_entries]}
    )
    raw_dir = write_dataset(
        tmp_path, schemas.NAV_PAYLOADS, [(1, 1, "A", timestamp_at(0), 200, payload)]
    )

    def run_refresh():
        return updating.refresh_prices(
            spark, raw_dir, warehouse.path, tmp_path / "quarantine"
        )

    assert collect_tuples(run_refresh()) == [
        (1, day(0), 10.0, 10.0, "unchanged"),
        (1, day(1), 10.0, 10.0, "unchanged"),
        (1, day(2), 9.0, 10.0, "updated"),
        (1, day(3), 11.0, None, "inserted"),
    ]
    assert collect_tuples(run_refresh(), "action") == [("unchanged",)] * 4
    rejected_df = spark.read.parquet(
        str(tmp_path / "quarantine/refused_prices.parquet")
    )
    assert collect_tuples(rejected_df, "nav", "reason") == [
        ("12", "bad_date"),
        ("N.A.", "bad_price"),
    ]
