"""Transaction volume by city tier, using each investor's address as of the transaction date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, lit, max_by

# T30 is the top 30 cities, B30 is "beyond the top 30", and Unknown covers unmatched locations.
CITY_TIERS = ("T30", "B30")
UNKNOWN_TIER = "Unknown"


def aggregate_capital_by_city_tier(
    transactions: DataFrame, addresses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate transaction count, gross amount and share of the total by investor city tier.

    An address is effective from its ``valid_from`` until the next one; same-day ties go to the
    highest ``address_id``. Transactions are pre-aggregated per investor and day before the union
    with address changes, so the date range bounds each window partition, even for pooled accounts.
    """
    tiers = cities.filter(col("city_tier").isin(*CITY_TIERS)).select(
        "city_id", "city_tier"
    )
    address_changes = (
        addresses.dropna(subset=["investor_id", "valid_from"])
        .groupBy("investor_id", col("valid_from").alias("day"))
        .agg(max_by("city_id", "address_id").alias("city_id"))
        .join(tiers.distinct().hint("rebalance"), "city_id", "left")
        .select(
            "investor_id", "day", coalesce("city_tier", lit(UNKNOWN_TIER)).alias("tier")
        )
    )
    daily_totals = transactions.groupBy(
        "investor_id", col("transaction_date").alias("day")
    ).agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    # Transactions with a null date sort first, before any address.
    as_of_window = Window.partitionBy("investor_id").orderBy(
        "day", col("tier").isNull()
    )
    effective_tier = coalesce(
        last("tier", ignorenulls=True).over(as_of_window), lit(UNKNOWN_TIER)
    )
    tier_totals = (
        address_changes.unionByName(daily_totals, allowMissingColumns=True)
        .withColumn("city_tier", effective_tier)
        .filter(col("transactions").isNotNull())
        .groupBy("city_tier")
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("amount").alias("amount"),
        )
    )
    # An unpartitioned window is safe here because there are at most three rows.
    grand_total = F.sum("amount").over(Window.partitionBy())
    return tier_totals.withColumn("share_pct", 100 * col("amount") / grand_total)
