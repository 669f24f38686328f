"""Fund performance metrics: growth, risk-adjusted return, drawdown and benchmark comparison."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    first,
    lead,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
    year,
    zeroifnull,
)

from fundlens.analytics.benchmarks import MIN_ALIGNED_DAYS, get_index_closes
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import (
    CALENDAR_DAYS_PER_YEAR,
    RISK_FREE_RATE,
    TRADING_DAYS_PER_YEAR,
    VALUATION_DATE,
)
from fundlens.functions import finance
from fundlens.operators.ranking import with_percentile_rank
from fundlens.operators.timeseries import (
    date_ordered_window,
    expanding_window,
    with_drawdown,
    with_returns,
)
from fundlens.runtime import materialize

MIN_EPISODE_DEPTH = 0.05
TRAILING_MONTHS = {
    "return_1m": 1,
    "return_3m": 3,
    "return_6m": 6,
    "return_1y": 12,
    "return_3y": 36,
}


def compute_fund_metrics(
    aligned_returns: DataFrame,
    master: DataFrame,
    risk_free_rate: float = RISK_FREE_RATE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute performance metrics for every fund in the master from its benchmark-aligned returns.

    Three conventions intentionally differ from the standard definitions. The Sortino ratio divides
    by the standard deviation of negative returns around their own mean. Alpha and beta regress raw
    returns on the gilt index, while tracking error is measured against the market index. A ratio
    is 0 if its standard deviation is zero or undefined.

    ``per`` lists additional grouping columns that distinguish multiple series of the same fund.
    """
    daily_return = col("daily_return")

    def compute_ratio(stddev: Column) -> Column:
        return zeroifnull(
            finance.risk_adjusted_return(avg(daily_return), stddev, risk_free_rate)
        )

    years = datediff(F.max("date"), F.min("date")) / CALENDAR_DAYS_PER_YEAR
    cagr = finance.compound_annual_growth_rate(
        min_by("nav", "date"), max_by("nav", "date"), years
    )
    metrics = (
        with_drawdown(aligned_returns, ["amfi_code", *per], "nav")
        .groupBy("amfi_code", *per)
        .agg(
            cagr.alias("cagr"),
            compute_ratio(stddev_samp(daily_return)).alias("sharpe_ratio"),
            compute_ratio(stddev_samp(when(daily_return < 0, daily_return))).alias(
                "sortino_ratio"
            ),
            finance.alpha(daily_return, "gilt_return").alias("alpha"),
            finance.beta(daily_return, "gilt_return").alias("beta"),
            F.min("drawdown").alias("max_drawdown"),
            finance.tracking_error(daily_return, "nifty_return").alias(
                "tracking_error"
            ),
        )
    )
    return get_fund_attributes(master, "scheme_name", "expense_ratio_pct").join(
        metrics, "amfi_code"
    )


def compute_stated_benchmark_metrics(
    aligned_returns: DataFrame,
    indices: DataFrame,
    master: DataFrame,
    min_pairs: int = MIN_ALIGNED_DAYS,
) -> DataFrame:
    """Compute each fund's alpha, beta and tracking error against its stated benchmark.

    After an index's first close, days without a close get a return of 0. Nulls are filled after
    the join to avoid a cross join of all indices and dates.
    """
    closes = get_index_closes(indices).withColumnRenamed("index_name", "benchmark")
    first_closes = closes.groupBy("benchmark").agg(F.min("date").alias("first_close"))
    benchmark_returns = with_returns(closes, "benchmark", "close_value").select(
        "benchmark", "date", col("daily_return").alias("move")
    )
    index_return = zeroifnull("move")
    return (
        aligned_returns.join(
            get_fund_attributes(master, "benchmark").join(first_closes, "benchmark"),
            "amfi_code",
        )
        .filter(col("date") > col("first_close"))
        .join(benchmark_returns, ["benchmark", "date"], "left")
        .groupBy("amfi_code", "benchmark")
        .agg(
            count("*").alias("pair_count"),
            finance.alpha("daily_return", index_return).alias("alpha"),
            finance.beta("daily_return", index_return).alias("beta"),
            finance.tracking_error("daily_return", index_return).alias(
                "tracking_error"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def running_drawdown(prices: DataFrame) -> DataFrame:
    """Add the fund's daily return, running peak and drawdown to each price row."""
    return with_drawdown(with_returns(prices, "amfi_code", "nav"), "amfi_code", "nav")


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown and the first date it was reached.

    ``trough_date`` is null for a fund with a single price.
    """
    trough = F.min(struct("drawdown", "date"))
    return (
        with_drawdown(prices, "amfi_code", "nav")
        .groupBy("amfi_code")
        .agg(
            trough["drawdown"].alias("max_drawdown"),
            when(count("*") > 1, trough["date"]).alias("trough_date"),
        )
    )


def drawdown_episodes(
    prices: DataFrame, min_depth: float = MIN_EPISODE_DEPTH
) -> DataFrame:
    """Find drawdown episodes of at least ``min_depth``, with their dates, depth and duration.

    An episode ends at the first price at or above the previous peak. An ongoing episode has a null
    ``recovery_date``, and its duration is measured up to the fund's latest price.
    """
    peak_date = F.max(when(col("drawdown") == 0, col("date"))).over(
        expanding_window("amfi_code")
    )
    trough = F.min(struct("drawdown", "date"))
    recovery_date = max_by("next_date", "date")
    end_date = coalesce(recovery_date, F.max("date"))
    return (
        with_drawdown(prices, "amfi_code", "nav")
        .withColumn("next_date", lead("date").over(date_ordered_window("amfi_code")))
        .withColumn("peak_date", peak_date)
        .groupBy("amfi_code", "peak_date")
        .agg(
            trough["date"].alias("trough_date"),
            recovery_date.alias("recovery_date"),
            trough["drawdown"].alias("drawdown"),
            datediff(end_date, "peak_date").alias("days_under_water"),
        )
        .filter(col("drawdown") <= -min_depth)
    )


def compute_trailing_returns(
    prices: DataFrame,
    as_of: date = VALUATION_DATE,
    horizons: Mapping[str, int] = TRAILING_MONTHS,
) -> DataFrame:
    """Compute each fund's point-to-point returns up to ``as_of``, as shown on a fact sheet.

    Both endpoints use the latest price on or before their date. Returns over more than a year are
    annualised. A return is null if the fund is younger than the horizon or has no price within it.
    """

    def get_nav_as_of(months_back: int) -> Column:
        is_on_or_before = col("date") <= add_months(lit(as_of), -months_back)
        return max_by("nav", when(is_on_or_before, col("date")))

    def compute_horizon_return(months: int) -> Column:
        growth_factor = F.pow(
            get_nav_as_of(0) / get_nav_as_of(months), min(1.0, 12 / months)
        )
        return when(F.max("date") > add_months(lit(as_of), -months), growth_factor - 1)

    return (
        prices.filter(col("date") <= as_of)
        .groupBy("amfi_code")
        .agg(
            F.max("date").alias("nav_date"),
            *[
                compute_horizon_return(months).alias(name)
                for name, months in horizons.items()
            ],
        )
    )


def compute_trading_day_cagr(prices: DataFrame) -> DataFrame:
    """Compute each fund's CAGR, counting every price after the first as one trading day."""
    endpoints = prices.groupBy("amfi_code").agg(
        min_by("nav", "date").alias("start_nav"),
        max_by("nav", "date").alias("end_nav"),
        (count("*") - 1).alias("trading_days"),
    )
    years = col("trading_days") / TRADING_DAYS_PER_YEAR
    return endpoints.withColumn(
        "cagr", finance.compound_annual_growth_rate("start_nav", "end_nav", years)
    )


def yearly_peer_ranks(prices: DataFrame, master: DataFrame) -> DataFrame:
    """Rank each fund's calendar-year return within its sub-category and add the prior year's rank.

    Returns are measured between the last prices of consecutive years. They are compared at
    10 decimal places so that floating-point noise cannot break a tie.
    """
    prior_year_window = (
        Window.partitionBy("amfi_code").orderBy("year").rangeBetween(-1, -1)
    )
    year_end_navs = prices.groupBy("amfi_code", year("date").alias("year")).agg(
        max_by("nav", "date").alias("nav")
    )
    year_return = finance.relative_change("nav", first("nav").over(prior_year_window))
    returns = materialize(
        year_end_navs.select("amfi_code", "year", year_return.alias("year_return"))
        .join(get_fund_attributes(master, "sub_category"), "amfi_code")
        .dropna()
        .withColumn("comparable", F.round("year_return", 10))
    )
    return with_percentile_rank(returns, ["year", "sub_category"], "comparable").select(
        "amfi_code",
        "year",
        "sub_category",
        "year_return",
        "peer_count",
        "percentile_rank",
        first("percentile_rank").over(prior_year_window).alias("previous_rank"),
    )
