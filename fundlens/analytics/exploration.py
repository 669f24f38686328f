"""Datasets for the exploratory charts on prices, AUM, inflows and investors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    desc,
    lit,
    substring,
    when,
    year,
)

from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import MARKET_PHASES, MarketPhase
from fundlens.functions.dates import market_phase
from fundlens.functions.numbers import finite_or_null
from fundlens.functions.vocabulary import is_sip
from fundlens.operators.joins import join_aggregate
from fundlens.operators.quantiles import exact_quantiles
from fundlens.operators.timeseries import fill_calendar, forward_fill
from fundlens.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

# Box plot whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

_YEAR_MONTH_PATTERN = r"\A\d{4}-(0[1-9]|1[0-2])\z"


def nav_trend(
    prices: DataFrame, master: DataFrame, phases: Sequence[MarketPhase] = MARKET_PHASES
) -> DataFrame:
    """Enrich each price with its fund name and market phase, where available."""
    return prices.join(
        get_fund_attributes(master, "scheme_name"), "amfi_code", "left"
    ).select(
        "amfi_code",
        "date",
        "scheme_name",
        "nav",
        market_phase("date", phases).alias("period"),
    )


def aum_by_year(snapshots: DataFrame) -> DataFrame:
    """Compute each fund house's yearly AUM as the mean of that year's snapshots."""
    return (
        snapshots.select("date", "fund_house", "aum_crore")
        .distinct()
        .groupBy(year("date").alias("year"), "fund_house")
        .agg(avg("aum_crore").alias("avg_aum"))
    )


def compute_time_weighted_aum(snapshots: DataFrame) -> DataFrame:
    """Compute the time-weighted average AUM and scheme count per fund house and year.

    Snapshots are unevenly spaced, so a simple mean overweights periods with frequent reports.
    Values are instead forward-filled daily from a fund house's first snapshot to its last.
    """
    metric_cols = ["aum_crore", "num_schemes"]
    deduplicated = snapshots.select("fund_house", "date", *metric_cols).distinct()
    daily = fill_calendar(
        forward_fill(deduplicated, "fund_house", metric_cols), "fund_house"
    )
    return daily.groupBy(year("date").alias("year"), "fund_house").agg(
        count("aum_crore").alias("days_covered"),
        avg("aum_crore").alias("avg_aum"),
        avg("num_schemes").alias("avg_schemes"),
    )


def sip_inflow_trend(inflows: DataFrame) -> DataFrame:
    """Return industry SIP inflows ordered by month, with the latest month flagged."""
    latest_month = inflows.agg(F.max("month")).scalar()
    monthly_inflows = inflows.select("month", "sip_inflow_crore").distinct()
    return monthly_inflows.withColumn(
        "is_latest", col("month") == latest_month
    ).orderBy("month")


def category_inflow_matrix(postings: DataFrame) -> DataFrame:
    """Pivot net inflows to one row per category and year and one column per month.

    Distinct postings for the same cell are summed; cells with no amount are null.
    """
    return (
        postings.select("month", "category", "net_inflow_crore")
        .filter(col("category").isNotNull() & col("month").rlike(_YEAR_MONTH_PATTERN))
        .distinct()
        .withColumn("month_column", concat(lit("m"), substring("month", 6, 2)))
        .groupBy("category", substring("month", 1, 4).cast("int").alias("year"))
        .pivot("month_column", list(MONTH_COLUMNS))
        .agg(F.sum(finite_or_null("net_inflow_crore")))
    )


def folio_trend(folio_counts: DataFrame) -> DataFrame:
    """Return industry investor account (folio) counts, ordered by reported month."""
    return (
        folio_counts.select("month", "total_folios_crore").distinct().orderBy("month")
    )


def age_group_share(transactions: DataFrame) -> DataFrame:
    """Compute the count and percentage of transactions per non-null age group."""
    counts = (
        transactions.filter(col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(count("*").alias("transaction_count"))
    )
    total = counts.agg(F.sum("transaction_count")).scalar()
    return counts.withColumn("share_pct", 100 * col("transaction_count") / total)


def get_sips_with_age_group(transactions: DataFrame) -> DataFrame:
    """Return SIP transactions with a non-null age group."""
    return transactions.filter(is_sip() & col("age_group").isNotNull())


def sip_ticket_distribution(transactions: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of SIP amounts per age group.

    Quartiles, whiskers and outliers are all derived from pre-aggregated payment counts per amount.
    """
    amount_counts = materialize(
        get_sips_with_age_group(transactions)
        .groupBy("age_group", "amount")
        .agg(count("*").alias("sips"))
    )
    quartiles = exact_quantiles(
        amount_counts, ["age_group"], "amount", QUARTILES, weight="sips"
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("amount").between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    return (
        join_aggregate(amount_counts, quartiles, "age_group")
        .groupBy("age_group")
        .agg(
            F.sum("sips").alias("sip_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(when(is_inlier, col("amount"))).alias("whisker_low"),
            F.max(when(is_inlier, col("amount"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("sips"))).alias("n_outliers"),
        )
    )


def capital_by_state(transactions: DataFrame) -> DataFrame:
    """Compute the gross transaction amount per non-null state, in descending order."""
    return (
        transactions.filter(col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum("amount").alias("amount"))
        .orderBy(desc("amount"), "state")
    )
