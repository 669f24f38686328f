"""Standard warehouse reports, computed directly from raw data without persisting tables."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.data import FundData
from fundlens.sources.schemas import NAV_HISTORY, SCHEME_PERFORMANCE
from fundlens.warehouse import reports, rows


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by assets under management."""
    scheme_performance = FundData(spark, data_dir).read(SCHEME_PERFORMANCE)
    return reports.top_funds_by_aum(rows.fact_aum(scheme_performance))


def top_funds_by_5y_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five funds by reported five-year return."""
    scheme_performance = FundData(spark, data_dir).read(SCHEME_PERFORMANCE)
    return reports.top_funds_by_5y_return(rows.fact_performance(scheme_performance))


def low_cost_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds with an expense ratio below 1%."""
    scheme_performance = FundData(spark, data_dir).read(SCHEME_PERFORMANCE)
    return reports.low_cost_funds(rows.fact_performance(scheme_performance))


def schemes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funds in each category."""
    return reports.schemes_by_category(FundData(spark, data_dir).funds("category"))


def monthly_average_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average NAV by fund and month."""
    return reports.monthly_average_nav(
        rows.fact_nav(FundData(spark, data_dir).read(NAV_HISTORY))
    )


def sip_capital_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total SIP amount by year, using the date dimension."""
    transactions = FundData(spark, data_dir).transactions(
        "transaction_date", "transaction_type", "amount"
    )
    return reports.sip_capital_by_year(transactions, rows.dim_date(spark))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross amount and transaction count by state."""
    return reports.sales_by_state(
        FundData(spark, data_dir).transactions("state", "amount")
    )


def exposure_by_risk_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and gross amount by fund risk grade."""
    data = FundData(spark, data_dir)
    transactions = data.transactions("amfi_code", "amount")
    return reports.exposure_by_risk_grade(transactions, data.funds("risk_category"))


def kyc_failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a failed KYC status."""
    columns = ("investor_id", "amfi_code", "amount", "kyc_status")
    return reports.kyc_failed_transactions(
        FundData(spark, data_dir).transactions(*columns)
    )


def redemptions_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total redemption amount by fund."""
    columns = ("amfi_code", "transaction_type", "amount")
    return reports.redemptions_by_fund(FundData(spark, data_dir).transactions(*columns))
