"""Risk report rankings: cohorts by ticket size; strategies by concentration, return and Sharpe."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, rank, try_divide, when

from fundlens.analytics.risk import ROLLING_DAYS, rolling_sharpe
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import CORRECTION, MarketPhase
from fundlens.functions.finance import relative_change

BASE_COHORT = 2024
RETURN_YEARS = (2022, 2025)


def compare_cohort_ticket_sizes(
    cohorts: DataFrame, base_year: int = BASE_COHORT
) -> DataFrame:
    """Compute the ratio of each cohort's mean SIP amount to that of the base cohort."""
    base_amount = F.max(when(col("first_tx_year") == base_year, col("avg_sip_amount")))
    # An unpartitioned window is safe here because there is only one row per year.
    ratio = try_divide("avg_sip_amount", base_amount.over(Window.partitionBy()))
    return cohorts.select(
        col("first_tx_year").cast("string").alias("subject"),
        lit(None).cast("bigint").alias("fund_count"),
        ratio.alias("value"),
    )


def compare_sector_concentration(sector_hhi: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the mean sector HHI per equity strategy, using each fund's latest snapshot."""
    latest_hhi = sector_hhi.groupBy("amfi_code").agg(
        max_by("sector_hhi", "portfolio_date").alias("value")
    )
    return _average_by_strategy(latest_hhi, master.filter(col("category") == "Equity"))


def compare_absolute_returns(
    prices: DataFrame, master: DataFrame, years: tuple[int, int] = RETURN_YEARS
) -> DataFrame:
    """Compute the mean fund return per strategy between the last prices of the two ``years``."""
    start_nav, end_nav = (
        max_by("nav", when(F.year("date") == year, col("date"))) for year in years
    )
    fund_returns = (
        prices.filter(F.year("date").isin(*years))
        .groupBy("amfi_code")
        .agg(relative_change(end_nav, start_nav).alias("value"))
    )
    return _average_by_strategy(fund_returns, master)


def compare_phase_sharpe(
    calendar_returns: DataFrame, master: DataFrame, phase: MarketPhase = CORRECTION
) -> DataFrame:
    """Compute the mean rolling Sharpe ratio per strategy over all fund-days of a market phase."""
    in_date_range = col("date").between(
        phase.start - timedelta(days=ROLLING_DAYS), phase.end
    )
    phase_sharpe = rolling_sharpe(calendar_returns.filter(in_date_range)).filter(
        col("date") >= phase.start
    )
    return _average_by_strategy(
        phase_sharpe.withColumnRenamed("rolling_sharpe", "value"), master
    )


def rank_comparisons(comparisons: Mapping[str, DataFrame]) -> DataFrame:
    """Union named comparisons and rank each by descending value; values equal to 8 decimals tie."""
    labelled = [
        df.select(lit(name).alias("comparison"), "*")
        for name, df in comparisons.items()
    ]
    rank_window = Window.partitionBy("comparison").orderBy(F.round("value", 8).desc())
    combined = reduce(DataFrame.unionByName, labelled).filter(col("value").isNotNull())
    return combined.withColumn("value_rank", rank().over(rank_window))


def _average_by_strategy(fund_values: DataFrame, master: DataFrame) -> DataFrame:
    fund_totals = fund_values.groupBy("amfi_code").agg(
        F.sum("value").alias("total"), count("value").alias("count")
    )
    return (
        fund_totals.filter(col("count") > 0)
        .join(get_fund_attributes(master, "sub_category").dropna(), "amfi_code")
        .groupBy(col("sub_category").alias("subject"))
        .agg(
            count("*").alias("fund_count"),
            (F.sum("total") / F.sum("count")).alias("value"),
        )
    )
