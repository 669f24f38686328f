"""Investor behaviour analytics: cohorts and systematic investment plan (SIP) continuity.

Transactions can be heavily skewed towards a single pooled account. Every analysis therefore
pre-aggregates each investor's rows (by day, by month or overall) before sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    nvl2,
    row_number,
    try_divide,
    when,
    year,
)

from fundlens.functions.dates import month_label, month_number
from fundlens.functions.vocabulary import is_sip

NEW, ACTIVE, AT_RISK = "New", "Active", "At-Risk"

# Minimum SIP count for a regular investor, and the mean payment gap above which they are at risk.
MIN_REGULAR_SIPS = 6
MAX_HEALTHY_GAP_DAYS = 35

MIN_STREAK_MONTHS = 6

SIP_COLUMNS = ("investor_id", "transaction_date", "transaction_type")


def get_valid_sips(transactions: DataFrame) -> DataFrame:
    """Return SIP payments with a non-null investor ID and transaction date."""
    return transactions.filter(
        is_sip() & col("investor_id").isNotNull() & col("transaction_date").isNotNull()
    )


def investor_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute mean SIP amount and gross volume by the year of each investor's first transaction.

    ``total_invested`` is gross: redemptions add to it.
    """
    investor_totals = (
        transactions.filter(col("investor_id").isNotNull())
        .groupBy("investor_id")
        .agg(
            year(F.min("transaction_date")).alias("first_tx_year"),
            F.sum(when(is_sip(), col("amount"))).alias("sip_amount"),
            count_if(is_sip()).alias("sip_count"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        investor_totals.filter(col("first_tx_year").isNotNull())
        .groupBy("first_tx_year")
        .agg(
            try_divide(F.sum("sip_amount"), F.sum("sip_count")).alias("avg_sip_amount"),
            F.sum("amount").alias("total_invested"),
        )
    )


def compute_sip_status(
    transactions: DataFrame,
    min_sips: int = MIN_REGULAR_SIPS,
    max_gap_days: float = MAX_HEALTHY_GAP_DAYS,
) -> DataFrame:
    """Compute each SIP investor's payment count, last payment date, mean gap and status.

    Also supports streaming input. The gaps sum to the span between the first and last payment, so
    their mean needs no sort. Investors with fewer than ``min_sips`` payments are marked as new and
    have a null gap.
    """
    sip_count = count("*")
    last_sip_date = F.max("transaction_date")
    span_days = datediff(last_sip_date, F.min("transaction_date"))
    mean_gap = when(sip_count >= min_sips, try_divide(span_days, sip_count - 1))
    status = (
        when(mean_gap.isNull(), NEW)
        .when(mean_gap > max_gap_days, AT_RISK)
        .otherwise(ACTIVE)
    )
    return (
        get_valid_sips(transactions)
        .groupBy("investor_id")
        .agg(
            sip_count.alias("sip_count"),
            last_sip_date.alias("last_sip_date"),
            mean_gap.alias("gap_days"),
            status.alias("status"),
        )
    )


def sip_continuity(
    transactions: DataFrame,
    min_sips: int = MIN_REGULAR_SIPS,
    max_gap_days: float = MAX_HEALTHY_GAP_DAYS,
) -> DataFrame:
    """Classify regular SIP investors as active or at risk by their mean gap between payments."""
    statuses = compute_sip_status(transactions, min_sips, max_gap_days)
    return statuses.filter(col("sip_count") >= min_sips).drop("last_sip_date")


def at_risk_investors(statuses: DataFrame) -> DataFrame:
    """Return rows of :func:`sip_continuity` or :func:`compute_sip_status` needing a renewal alert."""
    return statuses.filter(col("status") == AT_RISK)


def compute_sip_gaps(transactions: DataFrame) -> DataFrame:
    """Return each SIP with the investor's previous SIP date and the gap in days.

    Same-day payments are ordered by ID, so only the first of each day can have a predecessor on an
    earlier date. Those dates are computed over distinct days and joined back on transaction ID.
    """
    sips = get_valid_sips(transactions).select(
        "transaction_id", "investor_id", "transaction_date"
    )
    date_window = Window.partitionBy("investor_id").orderBy("transaction_date")
    first_daily_sips = (
        sips.groupBy("investor_id", "transaction_date")
        .agg(F.min("transaction_id").alias("opener_id"))
        .select(
            "opener_id", lag("transaction_date").over(date_window).alias("day_before")
        )
    )
    prev_date = nvl2("opener_id", "day_before", "transaction_date")
    return (
        sips.join(first_daily_sips, col("transaction_id") == col("opener_id"), "left")
        .select(*sips.columns, prev_date.alias("prev_date"))
        .withColumn("gap_days", datediff("transaction_date", "prev_date"))
    )


def find_sip_streaks(
    transactions: DataFrame, min_months: int = MIN_STREAK_MONTHS
) -> DataFrame:
    """Find each investor's SIP streaks of at least ``min_months`` consecutive calendar months."""
    monthly_sips = (
        get_valid_sips(transactions)
        .groupBy("investor_id", month_number("transaction_date").alias("month"))
        .agg(count("*").alias("sips"), F.sum("amount").alias("amount"))
    )
    # Gaps and islands: month minus row number is constant within a streak, so it identifies it.
    streak_id = col("month") - row_number().over(
        Window.partitionBy("investor_id").orderBy("month")
    )
    return (
        monthly_sips.withColumn("run", streak_id)
        .groupBy("investor_id", "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("sips").alias("sip_count"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the share of each cohort that pays a SIP each month, with cohorts by first SIP month."""
    # collect_set is safe here: its size is bounded by the number of calendar months.
    investor_months = (
        get_valid_sips(transactions)
        .groupBy("investor_id")
        .agg(collect_set(month_number("transaction_date")).alias("months"))
        .withColumn("cohort", array_min("months"))
    )
    active_counts = (
        investor_months.select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_investors"))
    )
    # Every investor is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_investors").over(Window.partitionBy("cohort"))
    return active_counts.select(
        month_label("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_investors",
        cohort_size.alias("cohort_size"),
        (col("active_investors") / cohort_size).alias("retention"),
    )
