"""Tests for appending external CSV files to the warehouse. The invalid records are synthetic."""

import pytest

from fundlens.errors import ConstraintError, LayoutError
from fundlens.plans.importing import load_csv_dataset
from tests.support import day, collect_tuples


@pytest.fixture
def load(spark, tmp_path):
    def load_csv_text(csv_text, *args):
        (tmp_path / "input.csv").write_bytes(csv_text.encode())
        return load_csv_dataset(
            spark, tmp_path / "input.csv", tmp_path / "warehouse", *args
        )

    return load_csv_text


def test_records_are_appended_or_quarantined_and_ids_stay_unique(spark, load, tmp_path):
    csv_text = (
        " Scheme_Code ,date,Price Day,NAV\r\n"
        "9007199254740993.0,x,2024-01-02,-1.5\n,x,soon,2\r\n,x,soon,2\n"
        "7.5,x,,1\n7,x,,NaN\n7,x\n"
    )
    after_first_load = collect_tuples(load(csv_text, "fact_nav", " price DAY"))
    expected = [(None, None, 2.0), (None, None, 2.0), (9007199254740993, day(1), -1.5)]
    assert sorted((row[1:] for row in after_first_load), key=expected.index) == expected
    rejected_df = spark.read.parquet(
        str(tmp_path / "warehouse/quarantine/fact_nav-*.parquet")
    )
    assert dict(collect_tuples(rejected_df, "record", "reason")) == {
        "7.5,x,,1": "unreadable_amfi_code",
        "7,x,,NaN": "missing_nav",
        "7,x": "wrong_field_count",
    }
    after_second_load = collect_tuples(load(csv_text, "fact_nav", "price day"))
    assert (
        set(after_first_load) < set(after_second_load)
        and len({row[0] for row in after_second_load}) == 6
    )


def test_constraint_violation_leaves_table_unchanged(spark, load, tmp_path, caplog):
    header = "transaction_id,amt,transaction_type,kyc_status\n"
    stored_rows = collect_tuples(
        load(header + "1,5, sip ,verified\n", "fact_transactions")
    )
    assert stored_rows == [(1, None, None, None, "SIP", 5.0, None, None, "Yes")]
    cases = {"1,5,sip,no": "already holds", "2,5,swap,no": "not one of"}
    cases["2,5,sip,no\n2,6,sip,no"] = "repeats"
    for records, expected_error in cases.items():
        with pytest.raises(ConstraintError, match=expected_error):
            load(header + records, "fact_transactions")
    with pytest.raises(LayoutError, match="date column"):
        load(header, "fact_transactions", "booked")

    result_df = load_csv_dataset(
        spark, tmp_path / "none", tmp_path / "warehouse", "fact_transactions"
    )
    assert collect_tuples(result_df) == stored_rows and "is missing" in caplog.text
