"""Tests for CSV I/O, dataset folders and schema conformance. Edge-case strings are synthetic."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from fundlens.errors import LayoutError, MissingInputError
from fundlens.operators.conform import project_to_schema, rename_aliases
from fundlens.sources import csv_files, schemas
from fundlens.sources.folders import InputFolder, OutputFolder
from tests.support import (
    assert_same_table,
    day,
    make_df,
    timestamp_at,
    collect_tuples,
    write_dataset,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " pad\t",
    "a,b",
    'say "hi"',
    "x\\",
    "one\ntwo",
    "a\r\nb",
    "#1",
    "Tāra",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [math.nan, math.inf, -math.inf, None, 0.1 + 0.2] * 2
    df = make_df(
        spark,
        "first string, number double, day date, time timestamp, last string",
        [
            (text, number, day(-200_000), timestamp_at(1.2345678), text)
            for text, number in zip(EDGE_CASE_STRINGS, numbers)
        ],
    )
    stored_df = OutputFolder(spark, tmp_path).write_csv("awkward", df)
    assert_same_table(stored_df.toArrow(), df.toArrow())


def test_read_csv_preserves_edge_case_strings(spark, tmp_path):
    strings = [*EDGE_CASE_STRINGS, "ends\n", '\n\n","\n', "\r"]
    df = make_df(
        spark, "first string, last string", [(a, b) for a in strings for b in strings]
    )
    OutputFolder(spark, tmp_path).write_csv("awkward", df)
    assert collect_tuples(
        csv_files.read_csv(spark, str(tmp_path / "awkward.csv"))
    ) == collect_tuples(df)


@pytest.mark.parametrize("split_bytes", [300, 10**8])
def test_read_csv_handles_mixed_line_endings_and_unescaped_quotes_at_any_split_size(
    spark, setting, tmp_path, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    notes = {'"a, ""b"""': 'a, "b"', '5" x': '5" x', "": None, "note": "note"}
    lines = [
        f"id,{note}{line_ending}"
        for line_ending in ("\r\n", "\n", "\r\n")
        for note in list(notes) * 10
    ]
    path = tmp_path / "notes.csv"
    path.write_bytes(
        "".join(["\N{BYTE ORDER MARK}id,note\r\n", "  \r\n", *lines]).encode()
    )
    df = csv_files.read_csv(spark, str(path))
    assert Counter(collect_tuples(df, "id", "note")) == {
        ("id", note): 30 for note in notes.values()
    }
    assert (df.rdd.getNumPartitions() > 1) == (split_bytes == 300)


def test_malformed_record_does_not_corrupt_adjacent_records(spark, tmp_path):
    lines = [
        '1,"Goa',
        "2,ok",
        '3,"two',
        'lines"',
        "4",
        '5,"open',
        '6,"quoted"',
        '7,"to the end',
    ]
    (tmp_path / "a.csv").write_text("\n".join(["id,state", *lines, "8,ok"]))
    (tmp_path / "b.csv").write_text("id,state\n9,ok\n10,a,b\n")
    records_df = csv_files.read_records(spark, str(tmp_path))
    assert dict(collect_tuples(csv_files.filter_well_formed(records_df))) == {
        "2": "ok",
        "3": "two\nlines",
        "6": "quoted",
        "8": "ok",
        "9": "ok",
    }
    assert dict(
        collect_tuples(
            csv_files.filter_malformed(records_df, lit(None)), "record", "reason"
        )
    ) == {
        **dict.fromkeys(['1,"Goa', '5,"open', '7,"to the end'], "unclosed_quote"),
        **dict.fromkeys(["4", "10,a,b"], "wrong_field_count"),
    }


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,state\n1,a\n")
    (tmp_path / "b.csv").write_text("state,id\nb,2\n")
    with pytest.raises(LayoutError, match="different headers"):
        csv_files.read_csv(spark, str(tmp_path))


def test_bigint_cast_accepts_integers_in_decimal_notation(spark):
    cases = {
        "119551.0": 119551,
        " -7.000 ": -7,
        "1e+16": 10**16,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    cases |= dict.fromkeys(["7.5", f"{2**63}.0", "NaN", "x"])
    df = make_df(spark, "text string, code string", [(text, text) for text in cases])
    assert (
        dict(
            collect_tuples(project_to_schema(df, {"text": "string", "code": "bigint"}))
        )
        == cases
    )


def test_csv_is_discovered_by_name_and_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "02_nav_history.csv").write_text(
        " NAV ,Scheme_Code,Date,Desk.Note\n10.5,7,3-4-2024,ok\nN/A,x,31-02-2024,\n"
    )
    inputs = InputFolder(spark, tmp_path)
    assert collect_tuples(inputs.read(schemas.NAV_HISTORY)) == [
        (None, None, None, None),
        (7, date(2024, 4, 3), 10.5, None),
    ]
    raw_df = inputs.read_as_delivered(schemas.NAV_HISTORY)
    assert raw_df.columns == ["nav", "amfi_code", "date", "Desk.Note"]


def test_generated_transaction_ids_are_independent_of_row_order(spark, tmp_path):
    def load_with_generated_ids(*amounts):
        lines = [
            "transaction_date,transaction_type,amount",
            *(f"n/a,SIP,{n}" for n in amounts),
        ]
        (tmp_path / "investor_transactions.csv").write_text("\n".join(lines))
        df = InputFolder(spark, tmp_path).read(schemas.INVESTOR_TRANSACTIONS)
        return collect_tuples(df, "transaction_id", "amount_inr")

    assert (
        load_with_generated_ids(9, 5, 9)
        == load_with_generated_ids(9, 9, 5)
        == [(1, 5.0), (2, 9.0), (3, 9.0)]
    )


def test_missing_input_error_lists_all_missing_datasets(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fund_master, nav_history"):
        InputFolder(spark, tmp_path).require(schemas.FUND_MASTER, schemas.NAV_HISTORY)


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "nav_history.csv").write_text("amfi_code,date,price\n1,2024-01-01,10\n")
    with pytest.raises(LayoutError, match="lacks the columns nav"):
        InputFolder(spark, tmp_path).read(schemas.NAV_HISTORY)


def test_rejects_duplicate_sources_for_one_dataset(spark, tmp_path):
    write_dataset(tmp_path, schemas.NAV_HISTORY, [])
    (tmp_path / "nav_history.csv").write_text("amfi_code,date,nav\n")
    with pytest.raises(LayoutError, match="twice"):
        InputFolder(spark, tmp_path).read(schemas.NAV_HISTORY)


def test_rejects_multiple_aliases_for_one_column(spark):
    with pytest.raises(LayoutError, match="means amount"):
        rename_aliases(make_df(spark, "AMT double, amount_inr double", []), ["amount"])


def test_projection_reorders_casts_and_adds_missing_columns(spark):
    df = make_df(
        spark, "extra int, amt string, Priced_On string", [(1, "2.5", "3-4-2024")]
    )
    target_schema = {"date_key": "date", "amount": "double", "state": "string"}
    projected_df = project_to_schema(
        rename_aliases(df, target_schema, {"priced_on": "date_key"}), target_schema
    )
    assert projected_df.dtypes == list(target_schema.items())
    assert collect_tuples(projected_df) == [(date(2024, 4, 3), 2.5, None)]


def test_timestamp_ntz_is_interpreted_as_utc(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 01:30:00' AS received_at")
    assert collect_tuples(project_to_schema(df, {"received_at": "timestamp"})) == [
        (timestamp_at(1.5),)
    ]


def test_publish_overwrites_outputs_and_returns_row_counts_even_if_empty(
    spark, tmp_path
):
    outputs = OutputFolder(spark, tmp_path)
    outputs.publish({"plain": spark.range(5), "text": spark.range(5)}, as_csv={"text"})
    row_counts = outputs.publish(
        {"plain": spark.range(2), "text": spark.range(0)}, as_csv={"text"}
    )
    assert row_counts == {"plain": 2, "text": 0}
