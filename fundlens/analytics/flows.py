"""Fund inflows and outflows over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    first,
    grouping_id,
    when,
)

from fundlens.functions.dates import month_label, month_number, utc_date
from fundlens.functions.finance import relative_change, total_purchased, total_redeemed
from fundlens.functions.vocabulary import is_sip

FLOW_COLUMNS = ("amfi_code", "transaction_date", "transaction_type", "amount")


def daily_fund_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases and redemptions per fund and day. Supports batch and streaming input.

    ``late_count`` counts late-arriving transactions: those received after their transaction date (UTC).
    """
    is_late = utc_date("received_at") > col("transaction_date")
    return (
        _drop_missing_fund_or_date(transactions)
        .groupBy("amfi_code", "transaction_date")
        .agg(
            count("*").alias("transaction_count"),
            total_purchased().alias("purchases"),
            total_redeemed().alias("redemptions"),
            count_if(is_late).alias("late_count"),
        )
    )


def compute_monthly_net_flows(transactions: DataFrame) -> DataFrame:
    """Compute monthly inflow, outflow, net and cumulative flow per fund, rounded to 2 decimals."""
    monthly_flows = (
        _drop_missing_fund_or_date(transactions)
        .groupBy("amfi_code", month_number("transaction_date").alias("number"))
        .agg(total_purchased().alias("paid_in"), total_redeemed().alias("paid_out"))
    )
    net_flow = col("paid_in") - col("paid_out")
    amounts = {
        "purchases": col("paid_in"),
        "redemptions": col("paid_out"),
        "net_flow": net_flow,
        "cumulative_net_flow": F.sum(net_flow).over(
            Window.partitionBy("amfi_code").orderBy("number")
        ),
    }
    return monthly_flows.select(
        "amfi_code",
        month_label("number").alias("month"),
        *[F.round(amount, 2).alias(name) for name, amount in amounts.items()],
    )


def roll_up_flows(
    transactions: DataFrame, dim_fund: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Roll up volumes and distinct investors by year, category and fund house, with all subtotals.

    ``depth`` is a row's number of grouping columns, which distinguishes a subtotal from a null
    category. Rows are pre-aggregated per investor before the rollup expands them for each depth.
    """
    rollup_cols = ["year", "category", "fund_house"]
    # Safe to broadcast: the date dimension has one row per day regardless of fact table size.
    calendar = broadcast(
        dim_date.select(col("date_key").alias("transaction_date"), "year")
    )
    investor_totals = (
        transactions.join(calendar, "transaction_date")
        .join(dim_fund.select("amfi_code", "category", "fund_house"), "amfi_code")
        .groupBy(*rollup_cols, "investor_id")
        .agg(
            count("*").alias("transactions"),
            total_purchased().alias("purchases"),
            total_redeemed().alias("redemptions"),
        )
    )
    totals = investor_totals.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("transactions").alias("transaction_count"),
        count_distinct("investor_id").alias("investor_count"),
        F.sum("purchases").alias("purchases"),
        F.sum("redemptions").alias("redemptions"),
    )
    return totals.select("depth", *[name for name in totals.columns if name != "depth"])


def compute_sip_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly SIP inflow, paying and new investor counts, and year-over-year growth."""
    investor_totals = (
        transactions.filter(is_sip() & col("transaction_date").isNotNull())
        .groupBy("investor_id", month_number("transaction_date").alias("number"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("joined", F.min("number").over(Window.partitionBy("investor_id")))
    )
    new_investor_id = when(col("joined") == col("number"), col("investor_id"))
    monthly_totals = investor_totals.groupBy("number").agg(
        F.sum("amount").alias("sip_inflow"),
        count("investor_id").alias("paying_investors"),
        count(new_investor_id).alias("new_investors"),
    )
    yoy_window = (
        Window.partitionBy(col("number") % 12).orderBy("number").rangeBetween(-12, -12)
    )
    yoy_growth = relative_change("sip_inflow", first("sip_inflow").over(yoy_window))
    return monthly_totals.select(
        month_label("number").alias("month"),
        "sip_inflow",
        "paying_investors",
        "new_investors",
        (100 * yoy_growth).alias("growth_pct"),
    )


def _drop_missing_fund_or_date(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        col("amfi_code").isNotNull() & col("transaction_date").isNotNull()
    )
