"""Tail risk and rolling risk-adjusted return.

``returns`` has one row per fund and day: ``amfi_code``, ``date`` and ``daily_return``. The jobs
pass the output of :func:`fundlens.cleaning.prices.calendar_returns`, where non-trading days have a
return of 0. Returns for trading days only are also supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    first,
    least,
    lit,
    percentile,
    rank,
    size,
    try_divide,
    when,
    year,
)

from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import (
    MARKET_PHASES,
    RISK_FREE_RATE,
    TAIL_FRACTION,
    MarketPhase,
)
from fundlens.functions.dates import market_phase
from fundlens.functions.finance import risk_adjusted_return
from fundlens.operators.quantiles import exact_quantiles, is_at_most_quantile, quantile
from fundlens.operators.rolling import with_rolling_moments
from fundlens.runtime import materialize

ROLLING_DAYS = 90
MIN_BACKTEST_RETURNS = 90
OTHER_PHASE = "Other"


def compute_tail_risk(series: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute ``var_95`` (5th percentile) and ``cvar_95`` (mean at or below it) per daily series.

    Both keep their sign, so losses are negative.
    """
    window = Window.partitionBy(key_col)
    ranked = series.filter(col(value_col).isNotNull()).withColumns(
        {
            "below": rank().over(window.orderBy(value_col)) - 1,
            "total": count("*").over(window),
        }
    )
    value_at_risk = quantile(value_col, TAIL_FRACTION)
    tail_mean = avg(when(is_at_most_quantile(TAIL_FRACTION), col(value_col)))
    # Cap CVaR at VaR: the floating-point mean of equal values can slightly exceed them.
    return ranked.groupBy(key_col).agg(
        value_at_risk.alias("var_95"), least(tail_mean, value_at_risk).alias("cvar_95")
    )


def fund_tail_risk(returns: DataFrame, master: DataFrame) -> DataFrame:
    """Compute one-day historical VaR and CVaR for each fund in the fund master."""
    tail_risk = compute_tail_risk(returns, "amfi_code", "daily_return")
    return tail_risk.join(get_fund_attributes(master, "scheme_name"), "amfi_code")


def var_backtest(
    returns: DataFrame, min_returns: int = MIN_BACKTEST_RETURNS
) -> DataFrame:
    """Compute the count and rate of breaches of the prior year's VaR per fund and year.

    A well-calibrated 95% VaR is breached on about 5% of days. The prior year must have at least
    ``min_returns`` returns. A fund-year has at most 366 returns, so they are collected into an
    array to avoid a second pass over the daily rows.
    """
    yearly_stats = returns.groupBy("amfi_code", year("date").alias("year")).agg(
        collect_list("daily_return").alias("returns"),
        count("daily_return").alias("return_days"),
        percentile("daily_return", TAIL_FRACTION).alias("var_95"),
    )
    prior_year_window = (
        Window.partitionBy("amfi_code").orderBy("year").rangeBetween(-1, -1)
    )
    var_threshold = first(when(col("return_days") >= min_returns, col("var_95")))
    breach_count = size(F.filter("returns", lambda x: x < col("prior_var_95")))
    return (
        yearly_stats.withColumn("prior_var_95", var_threshold.over(prior_year_window))
        .filter(col("prior_var_95").isNotNull())
        .withColumn("breaches", breach_count.cast("bigint"))
        .withColumn("breach_rate", try_divide("breaches", "return_days"))
        .select(
            "amfi_code",
            "year",
            "prior_var_95",
            "return_days",
            "breaches",
            "breach_rate",
        )
    )


def rolling_sharpe(
    returns: DataFrame,
    window_days: int = ROLLING_DAYS,
    risk_free_rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compute the annualised Sharpe ratio over the trailing ``window_days`` returns for each row.

    The ratio is null until the window is full, and when all returns in the window are equal.
    """
    sharpe = risk_adjusted_return("rolling_mean", "rolling_std", risk_free_rate)
    return with_rolling_moments(
        returns, "amfi_code", "daily_return", window_days
    ).select(
        "amfi_code",
        "date",
        "rolling_mean",
        "rolling_std",
        sharpe.alias("rolling_sharpe"),
    )


def market_phase_performance(
    sharpe_ratios: DataFrame,
    master: DataFrame,
    phases: Sequence[MarketPhase] = MARKET_PHASES,
) -> DataFrame:
    """Compute the mean and exact median rolling Sharpe ratio per sub-category and market phase."""
    group_keys = ["sub_category", "period"]
    ratios = materialize(
        sharpe_ratios.join(get_fund_attributes(master, "sub_category"), "amfi_code")
        .withColumn("period", coalesce(market_phase("date", phases), lit(OTHER_PHASE)))
        .select(*group_keys, "amfi_code", "rolling_sharpe")
        .dropna()
    )
    summary = ratios.groupBy(*group_keys).agg(
        count_distinct("amfi_code").alias("fund_count"),
        count("*").alias("fund_days"),
        avg("rolling_sharpe").alias("mean_sharpe"),
    )
    medians = exact_quantiles(
        ratios, group_keys, "rolling_sharpe", {"median_sharpe": 0.5}
    )
    return summary.join(medians, group_keys)
