"""Tests for ingesting NAV API responses and distributor files. All test data is synthetic."""

import csv
import json
from datetime import date

from fundlens.plans import ingestion
from fundlens.sources import distributor_files, payloads
from fundlens.sources.schemas import NAV_PAYLOADS, TRANSACTION_FILES
from tests.support import make_df, timestamp_at, collect_tuples, write_dataset


def make_nav_history_json(*navs: str, **meta: str | None) -> str:
    items = [
        {"date": f"0{day}-01-2024", "nav": nav} for day, nav in enumerate(navs, start=1)
    ]
    return json.dumps({"meta": meta, "data": items})


def make_raw_rows(*contents: str) -> list[tuple]:
    return [
        (file_id, "day.csv", timestamp_at(0), text)
        for file_id, text in enumerate(contents, start=1)
    ]


def test_failed_fetches_are_labeled_with_reason(spark):
    valid_body = make_nav_history_json("10")
    cases = [
        (200, valid_body, None),
        (200, f" {valid_body}\n", None),
        (200, '{"meta": "none", "data": [7, null]}', None),
        (None, valid_body, "no_response"),
        (503, valid_body, "http_error"),
        (200, None, "not_a_json_object"),
        (200, valid_body[:-1], "not_a_json_object"),
        (200, valid_body + " trailer", "not_a_json_object"),
        (200, valid_body + "}", "not_a_json_object"),
        (200, valid_body + ',"x":1', "not_a_json_object"),
        (200, valid_body + "," + valid_body, "not_a_json_object"),
        (200, valid_body + ',{"seal":0}],"x":[1', "not_a_json_object"),
        (200, f"[{valid_body}]", "not_a_json_object"),
        (200, valid_body.replace('"', "'"), "not_a_json_object"),
        (200, '{"data": []}', "no_prices"),
        (200, '{"data": {"nav": "1"}}', "no_prices"),
        (200, "{}", "no_prices"),
    ]
    rows = [
        (n, 1, "label", timestamp_at(0), status, body)
        for n, (status, body, _) in enumerate(cases)
    ]
    fetches_df = payloads.parse_fetches(make_df(spark, NAV_PAYLOADS, rows))
    assert collect_tuples(fetches_df, "fetch_id", "reason") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_keeps_latest_successful_fetch_and_defaults_missing_names(spark):
    rows = [
        (
            1,
            7,
            "Label",
            timestamp_at(1),
            200,
            make_nav_history_json("1", "2", "3", scheme_name="Old"),
        ),
        (
            2,
            7,
            "Label",
            timestamp_at(2),
            200,
            make_nav_history_json("4", scheme_name="Tied"),
        ),
        (
            3,
            7,
            "Label",
            timestamp_at(2),
            200,
            make_nav_history_json(" N.A.", fund_house=None),
        ),
        (4, 7, "Label", timestamp_at(3), 502, make_nav_history_json("6")),
    ]
    histories_df = payloads.get_latest_histories(
        payloads.parse_fetches(make_df(spark, NAV_PAYLOADS, rows))
    )
    assert collect_tuples(histories_df) == [
        (7, "Label", "Unknown", "01-01-2024", " N.A.", timestamp_at(2))
    ]


def test_unquoted_json_price_preserves_original_text(spark):
    body = '{"data": [{"date": 1, "nav": 12.3400}, {"nav" :12345678.5, "date": 2}]}'
    raw_df = make_df(spark, NAV_PAYLOADS, [(1, 7, "A", timestamp_at(0), 200, body)])
    histories_df = payloads.get_latest_histories(payloads.parse_fetches(raw_df))
    assert collect_tuples(histories_df, "date", "nav") == [
        ("1", "12.3400"),
        ("2", "12345678.5"),
    ]


def test_refresh_overwrites_only_funds_with_newer_fetches(spark, tmp_path):
    def ingest(run_name, fetches):
        raw_dir = write_dataset(tmp_path / run_name, NAV_PAYLOADS, fetches)
        stored_df = ingestion.ingest_nav_payloads(
            spark, raw_dir, tmp_path / "processed"
        )
        return collect_tuples(stored_df, "scheme_code", "nav")

    assert ingest("nothing", [(0, 1, "A", timestamp_at(0), 503, None)]) == []
    ingest(
        "first",
        [
            (fund, fund, "A", timestamp_at(5), 200, make_nav_history_json("1", "2"))
            for fund in (1, 2, 3)
        ],
    )
    refresh_batch = [
        (4, 1, "A", timestamp_at(9), 200, make_nav_history_json("newer")),
        (5, 2, "A", timestamp_at(9), 200, "cut off"),
        (6, 3, "A", timestamp_at(1), 200, make_nav_history_json("older")),
        (
            -1,
            3,
            "A",
            timestamp_at(5),
            200,
            make_nav_history_json("same time, lower id"),
        ),
    ]
    expected = [(1, "newer"), (2, "1"), (2, "2"), (3, "1"), (3, "2")]
    assert ingest("second", refresh_batch) == expected
    assert ingest("again", refresh_batch) == expected
    assert (tmp_path / "processed/fetched_prices/scheme_code=1").is_dir()
    failed_df = spark.read.parquet(str(tmp_path / "processed/unusable_fetches.parquet"))
    assert collect_tuples(failed_df, "fetch_id", "reason") == [(5, "not_a_json_object")]


def test_each_file_is_parsed_using_its_own_header(spark):
    files = make_raw_rows(
        " Amt ,TRANSACTION_ID,amfi,transaction_date,transaction_type\r\n"
        "\r\n 5.5 ,1,x,3-4-2024, sell\r\n",
        '\N{BYTE ORDER MARK}kyc_status,"amount_inr",remarks,units\nno,7,"a, b",NaN',
    )
    lines_df = distributor_files.parse_lines(make_df(spark, TRANSACTION_FILES, files))
    assert collect_tuples(distributor_files.get_accepted_lines(lines_df)) == [
        (1, 3, 1, None, None, date(2024, 4, 3), "sell", 5.5, None, None, "Pending"),
        (2, 2, None, None, None, None, None, 7.0, None, None, "No"),
    ]


def test_field_splitting_matches_python_csv_reader(spark):
    states = [
        '"a,b"',
        '"a ""b"", c"',
        '""""',
        'a"b',
        '"a"b',
        '"open, end',
        '"' + "x," * 9000 + '"',
    ]
    content = "amount,state\n" + "\n".join(f"1,{state}" for state in states)
    lines_df = distributor_files.parse_lines(
        make_df(spark, TRANSACTION_FILES, make_raw_rows(content))
    )
    expected = [next(csv.reader([state]))[0] for state in states]
    assert [
        state for _, state in collect_tuples(lines_df, "line_no", "state")
    ] == expected


def test_audit_accounts_for_every_file_and_line(spark, tmp_path):
    files = make_raw_rows(
        'amount,state\n1,A\n1,A\n \t\n2\n3,A,extra\n0,A\n"1,000",A\n,A\n',
        "amount,AMT\n1,1\n",
        " \r\n",
        "amount\n",
    ) + [(5, "note.txt", timestamp_at(0), "amount\n1\n")]
    audit_df = ingestion.audit_transaction_files(
        spark,
        write_dataset(tmp_path, TRANSACTION_FILES, files),
        tmp_path / "quarantine",
    )
    assert collect_tuples(audit_df.drop("file_name")) == [
        (1, "read", 7, 2, 3, 2),
        (2, "rejected", 0, 0, 0, 0),
        (3, "empty", 0, 0, 0, 0),
        (4, "read", 0, 0, 0, 0),
        (5, "skipped", 0, 0, 0, 0),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/refused_lines.parquet"))
    assert collect_tuples(rejected_df, "line_no", "line", "reason")[:3] == [
        (5, "2", "malformed"),
        (6, "3,A,extra", "malformed"),
        (7, "0,A", "bad_amount"),
    ]
