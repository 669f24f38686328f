"""Tests for the management reports. Every headline metric is recomputed in SQL."""

import pytest

from fundlens.analytics.findings import format_finding
from fundlens.plans.findings import write_market_findings, write_risk_findings
from fundlens.sources.schemas import FLAT_DATASETS
from tests.support import make_df, run_sql_file, collect_tuples, write_dataset

COLUMNS = ("finding_no", "value", "statement")


@pytest.mark.parametrize(
    "write, topic", [(write_market_findings, "market"), (write_risk_findings, "risk")]
)
def test_findings_match_sql_and_appear_in_report(
    spark, data_dir, tmp_path, write, topic
):
    _, values, statements = zip(
        *collect_tuples(write(spark, data_dir, tmp_path), *COLUMNS)
    )
    expected = run_sql_file(data_dir, f"{topic}_finding_values")["value"]
    assert values == pytest.approx(expected.tolist())
    report = (tmp_path / f"{topic}_findings.md").read_text(encoding="utf-8")
    assert all(statement in report for statement in statements)


@pytest.mark.parametrize(
    "write, count", [(write_market_findings, 10), (write_risk_findings, 5)]
)
def test_finding_values_are_null_for_empty_input(spark, tmp_path, write, count):
    for layout in FLAT_DATASETS:
        write_dataset(tmp_path, layout, [])
    findings_df = write(spark, tmp_path, tmp_path / "reports")
    assert collect_tuples(findings_df, "finding_no", "value") == [
        (n + 1, None) for n in range(count)
    ]


def test_format_finding_normalizes_line_breaks_in_names(spark):
    df = make_df(spark, "house string, share double", [(" North\r\nStar", 12.5)])
    finding_df = format_finding(df, "house", "share", "%s has %.1f%%.", df.columns)
    assert collect_tuples(finding_df, "statement") == [("North Star has 12.5%.",)]
