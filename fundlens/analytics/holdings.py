"""Fund holdings analytics: stock and sector concentration, and portfolio turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from fundlens.cleaning.funds import get_fund_attributes


def portfolio_hhi(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Compute stock-level concentration (HHI) for each snapshot of each fund in the master."""
    scores = holdings.groupBy("amfi_code", "portfolio_date").agg(
        _herfindahl().alias("hhi_score")
    )
    return scores.join(get_fund_attributes(master, "scheme_name"), "amfi_code")


def compute_sector_hhi(holdings: DataFrame) -> DataFrame:
    """Compute sector concentration (HHI) and the largest sector for each snapshot.

    Sector weights are compared at 6 decimal places, with ties broken alphabetically.
    """
    sector_weights = (
        holdings.dropna(subset=["sector", "weight_pct"])
        .groupBy("amfi_code", "portfolio_date", "sector")
        .agg(F.sum("weight_pct").alias("weight_pct"))
    )
    sort_key = struct(-F.round("weight_pct", 6), "sector")
    return sector_weights.groupBy("amfi_code", "portfolio_date").agg(
        count("*").cast("int").alias("sector_count"),
        _herfindahl().alias("sector_hhi"),
        F.min(sort_key)["sector"].alias("top_sector"),
    )


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Compute each sector's summed weight across funds and its share of the total, per snapshot date.

    Funds are weighted equally, regardless of size.
    """
    sector_weights = (
        holdings.filter(col("sector").isNotNull())
        .groupBy("portfolio_date", "sector")
        .agg(F.sum("weight_pct").alias("weight_pct"))
    )
    total_weight = F.sum("weight_pct").over(Window.partitionBy("portfolio_date"))
    return sector_weights.withColumn("share", try_divide("weight_pct", total_weight))


def compute_portfolio_turnover(holdings: DataFrame) -> DataFrame:
    """Compute each fund's portfolio turnover since its previous snapshot.

    ``turnover_pct`` is half the sum of absolute weight changes, so a full replacement gives 100.
    A stock counts as held if it appears in the snapshot; its change is skipped if a weight is null.
    Each holding is added to its own snapshot and subtracted from the next, which detects entries
    and exits without an outer join.
    """
    date_window = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    snapshots = holdings.select("amfi_code", "portfolio_date").distinct()
    adjacent_dates = snapshots.withColumns(
        {
            "before": lag("portfolio_date").over(date_window),
            "after": lead("portfolio_date").over(date_window),
        }
    )
    stack_expr = stack(
        lit(2), "portfolio_date", "before", lit(1), "after", "portfolio_date", lit(-1)
    )
    period_keys = ["amfi_code", "portfolio_date", "previous_date"]
    has_all_weights = count("weight_pct") == count("*")
    weight_change = when(has_all_weights, F.sum(col("sign") * col("weight_pct")))
    stock_changes = (
        holdings.join(adjacent_dates, ["amfi_code", "portfolio_date"])
        .select(
            "amfi_code",
            "stock_symbol",
            "weight_pct",
            stack_expr.alias(*period_keys[1:], "sign"),
        )
        .dropna(subset=period_keys)
        .groupBy(*period_keys, "stock_symbol")
        .agg(F.sum("sign").alias("net"), weight_change.alias("change"))
    )
    return stock_changes.groupBy(*period_keys).agg(
        count_if(col("net") > 0).alias("stocks_entered"),
        count_if(col("net") < 0).alias("stocks_exited"),
        (F.sum(F.abs("change")) / 2).alias("turnover_pct"),
    )


def _herfindahl() -> Column:
    """Return the Herfindahl-Hirschman index aggregate: the sum of squared fractional weights."""
    fraction = col("weight_pct") / 100
    return F.sum(fraction * fraction)
