"""Queries for the exploratory charts on prices, the fund industry and investors."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics import estimates, exploration, regions
from fundlens.data import FundData
from fundlens.sources import schemas

_TICKET_COLUMNS = ("age_group", "transaction_type", "amount")


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's name and NAV series, labelling the bull run and correction periods."""
    data = FundData(spark, data_dir)
    return exploration.nav_trend(data.prices(), data.master())


def aum_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average assets under management (AUM) by fund house and year."""
    return exploration.aum_by_year(
        FundData(spark, data_dir).read(schemas.AUM_BY_FUND_HOUSE)
    )


def time_weighted_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUM by fund house and year, weighting each snapshot by how long it was in effect."""
    return exploration.compute_time_weighted_aum(
        FundData(spark, data_dir).read(schemas.AUM_BY_FUND_HOUSE)
    )


def sip_inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry-wide monthly SIP inflows, flagging the latest month."""
    return exploration.sip_inflow_trend(
        FundData(spark, data_dir).read(schemas.MONTHLY_SIP_INFLOWS)
    )


def category_inflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inflows as a category-by-month matrix."""
    inflows = FundData(spark, data_dir).read(schemas.CATEGORY_INFLOWS)
    return exploration.category_inflow_matrix(inflows)


def folio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry-wide folio (investor account) count over time."""
    return exploration.folio_trend(
        FundData(spark, data_dir).read(schemas.INDUSTRY_FOLIO_COUNT)
    )


def age_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age group's share of transactions."""
    return exploration.age_group_share(
        FundData(spark, data_dir).transactions("age_group")
    )


def sip_ticket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box-plot statistics of SIP amounts by age group."""
    transactions = FundData(spark, data_dir).transactions(*_TICKET_COLUMNS)
    return exploration.sip_ticket_distribution(transactions)


def approx_sip_ticket_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of SIP amounts by age group."""
    return estimates.estimate_sip_ticket_quartiles(
        FundData(spark, data_dir).transactions(*_TICKET_COLUMNS)
    )


def capital_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross capital by state in descending order, excluding unknown states."""
    return exploration.capital_by_state(
        FundData(spark, data_dir).transactions("state", "amount")
    )


def capital_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross capital for the top 30 cities vs. the rest, by address at transaction time."""
    data = FundData(spark, data_dir)
    transactions = data.transactions("investor_id", "transaction_date", "amount")
    return regions.aggregate_capital_by_city_tier(
        transactions, *map(data.read, schemas.ADDRESS_DATASETS)
    )
