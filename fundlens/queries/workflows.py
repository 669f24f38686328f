"""Queries that run a job end to end and return a summary of its output."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.plans import exploration, findings, refresh, risk
from fundlens.runtime import new_scratch_path


def run_risk_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six risk outputs and return their row counts."""
    return risk.run_risk_analytics(spark, data_dir, new_scratch_path(spark, "reports"))


def run_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten chart datasets and return their row counts."""
    return exploration.run_exploration(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management report on the market and return its ten findings."""
    return findings.write_market_findings(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def risk_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management report on risk and investor behaviour and return its five findings."""
    return findings.write_risk_findings(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven pipeline stages and return their row counts."""
    output_dirs = [
        new_scratch_path(spark, zone) for zone in ("processed", "warehouse", "reports")
    ]
    return refresh.run_full_refresh(spark, data_dir, *output_dirs)
