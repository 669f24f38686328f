"""Generate the management reports, with every figure computed from the data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import holdings, investors, risk
from fundlens.analytics.findings import Finding
from fundlens.analytics.market_findings import MARKET_FINDINGS
from fundlens.analytics.risk_findings import RISK_FINDINGS
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.data import FundData
from fundlens.plans.exploration import chart_builders
from fundlens.plans.risk import shared_inputs
from fundlens.plans.summaries import summary
from fundlens.runtime import run_concurrently
from fundlens.sources import storage

_FINDINGS_SCHEMA = (
    "finding_no int, topic string, subject string, value double, unit string, statement string,"
    " dataset string"
)


def write_market_findings(
    spark: SparkSession, raw_dir: str, report_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``market_findings.md``, and return its ten findings as rows."""
    with chart_builders(FundData(spark, raw_dir, warehouse_dir)) as charts:
        return _write_report(
            spark, report_dir, "Market findings", MARKET_FINDINGS, charts
        )


def write_risk_findings(
    spark: SparkSession, raw_dir: str, report_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``risk_findings.md``, and return its five findings as rows."""
    data = FundData(spark, raw_dir, warehouse_dir)

    def run_with_sub_category(
        analysis: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        sub_categories = get_fund_attributes(data.master(), "sub_category")
        return analysis(df, data.master()).join(sub_categories, "amfi_code")

    with shared_inputs(data) as (returns, transactions):
        datasets = {
            "var_cvar_report": partial(
                run_with_sub_category, risk.fund_tail_risk, returns
            ),
            "investor_cohorts": partial(investors.investor_cohorts, transactions),
            "sip_continuity": partial(investors.sip_continuity, transactions),
            "portfolio_hhi": partial(
                run_with_sub_category, holdings.portfolio_hhi, data.holdings()
            ),
            "market_phase_performance": partial(
                risk.market_phase_performance,
                risk.rolling_sharpe(returns),
                data.master(),
            ),
        }
        return _write_report(
            spark, report_dir, "Risk findings", RISK_FINDINGS, datasets
        )


def _write_report(
    spark: SparkSession,
    report_dir: str,
    title: str,
    findings: Sequence[Finding],
    datasets: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    def evaluate(number: int, finding: Finding) -> tuple:
        subject, value, statement = finding.evaluate(datasets[finding.dataset]())
        return (
            number,
            finding.topic,
            subject,
            value,
            finding.unit,
            statement,
            finding.dataset,
        )

    actions = {
        finding.topic: partial(evaluate, number, finding)
        for number, finding in enumerate(findings, start=1)
    }
    rows = list(run_concurrently(spark, actions).values())
    sections = [
        f"## {number}. {topic}\n\n{statement}\n\nData: `{dataset}`\n"
        for number, topic, *_, statement, dataset in rows
    ]
    path = storage.join(report_dir, title.lower().replace(" ", "_") + ".md")
    storage.write_text(spark, path, "\n".join([f"# {title}\n", *sections]))
    return summary(spark, rows, _FINDINGS_SCHEMA)
