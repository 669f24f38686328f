"""The ten standard reports on the star schema. Parameters are named after their input tables.

Unless a report filters by transaction type, amounts are gross: redemptions are added, not netted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, desc_nulls_last

from fundlens.functions.dates import month_label, month_number
from fundlens.functions.vocabulary import KYC_FAILED, is_redemption, is_sip

LEADERBOARD_SIZE = 5

# A fund is low-cost if its annual expense ratio, in percent, is below this threshold.
LOW_COST_LIMIT = 1.0


def top_funds_by_aum(fact_aum: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top funds by assets under management."""
    return _leaderboard(fact_aum, "aum_amount", top_n)


def top_funds_by_5y_return(
    fact_performance: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top funds by reported five-year return."""
    return _leaderboard(fact_performance, "return_5y", top_n)


def low_cost_funds(
    fact_performance: DataFrame, threshold: float = LOW_COST_LIMIT
) -> DataFrame:
    """Return the funds whose expense ratio is below ``threshold``."""
    ratios = fact_performance.select("amfi_code", "expense_ratio")
    return ratios.filter(col("expense_ratio") < threshold)


def schemes_by_category(dim_fund: DataFrame) -> DataFrame:
    """Count funds per category, treating each plan of a scheme as a separate fund."""
    return dim_fund.groupBy("category").agg(
        count("amfi_code").alias("unique_schemes_count")
    )


def monthly_average_nav(fact_nav: DataFrame) -> DataFrame:
    """Return the average published NAV per fund and month."""
    return (
        fact_nav.groupBy("amfi_code", month_number("date_key").alias("month"))
        .agg(avg("nav").alias("average_nav"))
        .select(
            "amfi_code", month_label("month").alias("execution_month"), "average_nav"
        )
    )


def sip_capital_by_year(fact_transactions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sum SIP amounts per year, excluding payments dated outside the date dimension."""
    # Safe to broadcast: the date dimension has one row per day regardless of fact table size.
    years = broadcast(
        dim_date.select(col("date_key").alias("transaction_date"), "year")
    )
    sips = fact_transactions.filter(is_sip()).join(years, "transaction_date")
    return sips.groupBy("year").agg(F.sum("amount").alias("total_sip_capital"))


def sales_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Return total transaction amount and count (``velocity``) per state, largest amount first."""
    return (
        fact_transactions.groupBy("state")
        .agg(
            F.sum("amount").alias("geographical_gross_sales"),
            count("*").alias("velocity"),
        )
        .orderBy(desc("geographical_gross_sales"), "state")
    )


def exposure_by_risk_grade(
    fact_transactions: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Return transaction count and total amount per risk grade for funds in ``dim_fund``.

    Transactions are pre-aggregated by fund to avoid join skew from popular funds.
    """
    fund_totals = fact_transactions.groupBy("amfi_code").agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    return (
        fund_totals.join(dim_fund, "amfi_code")
        .groupBy("risk_grade")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("amount").alias("pooled_capital"),
        )
    )


def kyc_failed_transactions(fact_transactions: DataFrame) -> DataFrame:
    """Return transactions with a failed KYC check; pending checks are excluded."""
    kyc_failures = fact_transactions.filter(col("kyc_status") == KYC_FAILED)
    return kyc_failures.select("investor_id", "amfi_code", "amount")


def redemptions_by_fund(fact_transactions: DataFrame) -> DataFrame:
    """Return the total redemption amount per fund."""
    redemptions = fact_transactions.filter(is_redemption())
    return redemptions.groupBy("amfi_code").agg(
        F.sum("amount").alias("total_liquidation_outflows")
    )


def _leaderboard(facts: DataFrame, measure: str, top_n: int) -> DataFrame:
    """Return the top funds by ``measure``, breaking ties by lowest fund code."""
    ranked = facts.select("amfi_code", measure).orderBy(
        desc_nulls_last(measure), "amfi_code"
    )
    return ranked.limit(top_n)
