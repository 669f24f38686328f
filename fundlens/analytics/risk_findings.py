"""Five findings on tail risk, investor cohorts, SIP continuity, concentration and resilience.

The fund-level inputs, ``var_cvar_report`` and ``portfolio_hhi``, must include ``sub_category``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, try_divide

from fundlens.analytics.findings import Finding, get_top_rows, format_finding
from fundlens.analytics.investors import AT_RISK, MAX_HEALTHY_GAP_DAYS
from fundlens.conventions import CORRECTION


def _report_highest_tail_risk(var_cvar_report: DataFrame) -> DataFrame:
    category_losses = var_cvar_report.groupBy("sub_category").agg(
        (-100 * avg("var_95")).alias("loss"), (-100 * avg("cvar_95")).alias("tail_loss")
    )
    return format_finding(
        get_top_rows(category_losses.dropna(), "loss", "sub_category"),
        "sub_category",
        "loss",
        "%s funds carry the most tail risk: on one day in twenty they lose %.2f%% or more,"
        " and %.2f%% on average.",
        category_losses.columns,
    )


def _report_largest_cohort(investor_cohorts: DataFrame) -> DataFrame:
    return format_finding(
        get_top_rows(investor_cohorts, "total_invested", "first_tx_year"),
        col("first_tx_year").cast("string"),
        "percent",
        "Investors who started in %d account for %.1f%% of all volume, more than any other cohort.",
        ["first_tx_year", "percent"],
    )


def _report_at_risk_share(sip_continuity: DataFrame) -> DataFrame:
    counts = sip_continuity.agg(
        count_if(col("status") == AT_RISK).alias("at_risk"), count("*").alias("regular")
    ).withColumn("percent", 100 * try_divide("at_risk", "regular"))
    return format_finding(
        counts,
        lit(AT_RISK),
        "percent",
        "%,d of %,d regular SIP investors (%.1f%%) pay on average more than"
        f" {MAX_HEALTHY_GAP_DAYS} days apart.",
        counts.columns,
    )


def _report_most_concentrated_category(portfolio_hhi: DataFrame) -> DataFrame:
    category_hhi = (
        portfolio_hhi.groupBy("amfi_code", "sub_category")
        .agg(max_by("hhi_score", "portfolio_date").alias("latest"))
        .groupBy("sub_category")
        .agg(avg("latest").alias("hhi"))
    )
    return format_finding(
        get_top_rows(category_hhi.dropna(), "hhi", "sub_category"),
        "sub_category",
        "hhi",
        "%s funds are the most concentrated: their mean HHI of %.3f is that of %.0f equal stocks.",
        ["sub_category", "hhi", try_divide(lit(1.0), "hhi")],
    )


def _report_most_resilient_category(market_phase_performance: DataFrame) -> DataFrame:
    correction_performance = market_phase_performance.filter(
        col("period") == CORRECTION.name
    )
    return format_finding(
        get_top_rows(correction_performance, "median_sharpe", "sub_category"),
        "sub_category",
        "median_sharpe",
        "%s funds held up best in the %s, with a median rolling Sharpe ratio of %.2f.",
        ["sub_category", "period", "median_sharpe"],
    )


RISK_FINDINGS = (
    Finding(
        "The heaviest tail risk",
        "var_cvar_report",
        "% lost in a day",
        _report_highest_tail_risk,
    ),
    Finding(
        "The largest investor cohort",
        "investor_cohorts",
        "% of volume",
        _report_largest_cohort,
    ),
    Finding(
        "SIP investors at risk",
        "sip_continuity",
        "% of investors",
        _report_at_risk_share,
    ),
    Finding(
        "The most concentrated funds",
        "portfolio_hhi",
        "HHI",
        _report_most_concentrated_category,
    ),
    Finding(
        "Resilience in a correction",
        "market_phase_performance",
        "ratio",
        _report_most_resilient_category,
    ),
)
