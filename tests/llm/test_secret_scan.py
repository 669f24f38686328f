"""Tests for secret scanning and the scan ledger. All credentials are synthetic."""

import re
from hashlib import sha256

import pytest

from fundlens.llm import queries, statements
from fundlens.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    REPORT_RULES,
    Rule,
    redact_secrets,
    scan_secrets,
)
from fundlens.llm.tables import STATE_DIR_SETTING
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_matches_duckdb,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
VERSIONS_SCHEMA = "path string, revision int, text string"


def extract_secrets(text):
    return [
        (rule.kind, text[start:end])
        for rule in DEFAULT_RULES
        for start, end in rule.spans(text)
    ]


def spans(findings):
    return [tuple(finding.values()) for finding in findings]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("'Api_KEY' = \"not/a+real=\"", [("assign", "not/a+real=")]),
        (f"token: {HEX}", [("assign", HEX), ("hex", HEX)]),
        ("token:secret: 12345678", []),
        ("ſecret=12345678 password\t=12345678 password=1234567", []),
        (f"x{ACCESS}y {ACCESS[:15]} {HEX[:31]}", [("access", ACCESS)]),
        ("db://admin:made-up@host/x http://host:80/a@b", [("url_password", "made-up")]),
        ("Bearer " + "x" * 20, [("bearer", "x" * 20)]),
        ("ghp_" + "X" * 36, [("forge_token", "ghp_" + "X" * 36)]),
        ("eyJ" * 100_000, []),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_default_rules_detect_expected_secrets(text, expected):
    assert extract_secrets(text) == expected


def test_scans_only_new_text_and_rule_pairs(spark, tmp_path):
    def get_ledger_rule_counts():
        return sorted(
            len(rules)
            for (rules,) in collect_tuples(spark.read.parquet(ledger_path), "rules")
        )

    def scan(rows, rules):
        findings_df = scan_secrets(
            make_df(spark, VERSIONS_SCHEMA, rows), ledger_path, rules
        )
        return [
            (path, revision, spans(findings))
            for path, revision, findings in collect_tuples(findings_df)
        ]

    ledger_path = str(tmp_path / "ledger")
    secret_text = f"😀 {ACCESS} pin 1234"
    history = [
        ("a", 1, secret_text),
        ("a", 2, "fixed"),
        ("a", 3, secret_text),
        ("b", 1, secret_text),
    ]
    access_spans = [("access", 2, 22)]
    expected = [
        ("a", 1, access_spans),
        ("a", 2, []),
        ("a", 3, access_spans),
        ("b", 1, access_spans),
    ]
    assert scan(history, BASE_RULES) == expected and get_ledger_rule_counts() == [3, 3]
    assert scan(history, BASE_RULES) == expected and get_ledger_rule_counts() == [3, 3]

    pin_rule = Rule("pin", r"pin (\d{4})", group=1)
    actual = scan([*history, ("c", 1, "pin 9999")], (*BASE_RULES, pin_rule))
    assert actual[-2:] == [
        ("b", 1, [*access_spans, ("pin", 27, 31)]),
        ("c", 1, [("pin", 4, 8)]),
    ]
    assert get_ledger_rule_counts() == [1, 1, 3, 3, 4]

    spark.read.parquet(ledger_path).write.mode("append").parquet(ledger_path)
    assert scan(history[:1], [pin_rule]) == [("a", 1, [("pin", 27, 31)])]


def test_returns_one_result_per_edge_case_row(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "x " * 1_000_000 + HEX), (None, HEX), (None, HEX)]
    corpus_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "digest", "findings", "rules"
    )
    actual = (
        scan_secrets(corpus_df, str(tmp_path)).orderBy("doc_id").toArrow().to_pylist()
    )
    leading_spans = [("hex", 0, 32)]
    trailing_spans = [("hex", 2_000_000, 2_000_032)]
    assert [spans(row["findings"]) for row in actual] == [
        leading_spans,
        leading_spans,
        [],
        [],
        trailing_spans,
    ]
    assert {row["digest"] for row in actual} == {"mine"}
    assert (
        scan_secrets(make_documents_df(spark, []), str(tmp_path / "new")).count() == 0
    )


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark, tmp_path):
    secret_text = f'{ACCESS} é token = "zz{HEX}zz" and {HEX}'
    rows = [
        (1, secret_text, "en", "s", 1),
        (2, None, None, None, 5),
        (3, "clean", "en", "s", None),
    ]
    redacted_df = redact_secrets(make_df(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path))
    expected_text = '<SECRET> é token = "<SECRET>" and <SECRET>'
    assert collect_tuples(redacted_df) == [
        (1, expected_text, "en", "s", len(expected_text)),
        *rows[1:],
    ]


def test_query_matches_sql_and_persists_ledger(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(STATE_DIR_SETTING, str(tmp_path))
    result_df = queries.document_secrets(session, data_dir)
    assert any((tmp_path / "secret-ledger").glob("*.parquet"))
    assert_matches_duckdb(result_df, statements.SECRET_COUNTS_SQL, data_dir)
    assert result_df.filter("base_sha256 != sha2(spans, 256)").isEmpty()
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    nested_spans_df = result_df.filter(
        r"spans RLIKE '^assign:\\d+(:\\d+),hex:\\d+\\1$'"
    )
    hex_assignments = collect_tuples(nested_spans_df, "doc_id", "spans")
    assert len(hex_assignments) > 5
    for doc_id, serialized_spans in hex_assignments:
        start, end, value_start, _ = map(int, re.findall(r"\d+", serialized_spans))
        assignment = re.compile(BASE_RULES[0].pattern).match(texts[doc_id], start)
        assert assignment.span(2) == (value_start, end)


def test_query_includes_key_name_in_assignment_span(spark, tmp_path):
    cases = [
        ('😀 Api_KEY\' = "not/a+real="', 1, 0, 0, "assign:2:25"),
        (f"token: {HEX} {ACCESS}", 1, 1, 1, "assign:0:39,hex:7:39,access:40:60"),
        ("password=1234567 token:secret: 12345678", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    corpus_df = make_documents_df(spark, [text for text, *_ in cases])
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(queries.document_secrets(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (_, *counts, serialized_spans) in enumerate(cases)
    ]
    assert REPORT_RULES[0].version != BASE_RULES[0].version
