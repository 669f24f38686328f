"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from fundlens.analytics.exploration import QUARTILES, get_sips_with_age_group
from fundlens.cleaning.funds import get_fund_attributes
from fundlens.conventions import TAIL_FRACTION
from fundlens.functions.dates import month_label, month_number

# The relative rank error of an approximate percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


def estimate_sip_ticket_quartiles(
    transactions: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate SIP amount quartiles per age group, along with the exact SIP count."""
    approx_quartiles = percentile_approx("amount", list(QUARTILES.values()), accuracy)
    return (
        get_sips_with_age_group(transactions)
        .groupBy("age_group")
        .agg(
            count("*").alias("sip_count"),
            *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
        )
    )


def estimate_category_value_at_risk(
    returns: DataFrame, master: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate one-day value at risk per sub-category and year from pooled fund returns."""
    return (
        returns.join(get_fund_attributes(master, "sub_category"), "amfi_code")
        .dropna(subset=["sub_category", "daily_return"])
        .groupBy("sub_category", year("date").alias("year"))
        .agg(
            count("*").alias("return_count"),
            percentile_approx("daily_return", TAIL_FRACTION, accuracy).alias("var_95"),
        )
    )


def estimate_active_investors(
    transactions: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate monthly and trailing 12-month active investors, and cumulative accounts (folios).

    HyperLogLog sketches are built once per month and merged for longer periods. The unpartitioned
    windows that merge them process only one row per calendar month.
    """
    folio_hash = xxhash64("investor_id", "amfi_code")
    monthly_sketches = (
        transactions.dropna(subset=["investor_id", "amfi_code", "transaction_date"])
        .groupBy(month_number("transaction_date").alias("number"))
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg("investor_id", precision).alias("investors"),
            hll_sketch_agg(folio_hash, precision).alias("folios"),
        )
    )

    def estimate_distinct_count(sketch_col: str, frame_start: int) -> Column:
        window = Window.orderBy("number").rangeBetween(frame_start, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg(sketch_col).over(window))

    return monthly_sketches.select(
        month_label("number").alias("month"),
        "transaction_count",
        hll_sketch_estimate("investors").alias("active_investors"),
        estimate_distinct_count("investors", -11).alias("active_investors_12m"),
        estimate_distinct_count("folios", Window.unboundedPreceding).alias(
            "folios_to_date"
        ),
    )
