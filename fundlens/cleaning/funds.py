"""Cleaning of fund reference data: the fund master, rating sheet and holdings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fundlens.functions.numbers import finite_or_null, parse_number
from fundlens.operators.conform import rename_aliases

RETURN_COLUMNS = ("return_1y", "return_3y", "return_5y")

# Inclusive bounds of a normal annual expense ratio, in percent.
NORMAL_EXPENSE_BAND = (0.1, 2.5)


def get_fund_attributes(master: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``amfi_code`` with the given columns, safe to join without fan-out."""
    cleaned = master.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in master.dtypes
            if data_type == "double"
        }
    )
    return cleaned.select("amfi_code", *columns).distinct()


def clean_rating_sheet(
    sheet: DataFrame, expense_bounds: tuple[float, float] = NORMAL_EXPENSE_BAND
) -> DataFrame:
    """Parse reported returns as numbers, defaulting to 0, and flag out-of-range expense ratios.

    Each rule applies only if its column is present. All rows and other columns are preserved.
    """
    sheet = rename_aliases(sheet, [*RETURN_COLUMNS, "expense_ratio"])
    cleaned_cols = {
        name: coalesce(parse_number(col(name).cast("string")), lit(0.0))
        for name in RETURN_COLUMNS
        if name in sheet.columns
    }
    if "expense_ratio" in sheet.columns:
        ratio = finite_or_null("expense_ratio")
        cleaned_cols["expense_ratio"] = ratio
        cleaned_cols["expense_ratio_anomaly"] = when(
            ~ratio.between(*expense_bounds), 1
        ).otherwise(0)
    return sheet.withColumns(cleaned_cols)


def deduplicate_holdings(raw: DataFrame) -> DataFrame:
    """Return distinct holdings per fund and snapshot, with non-finite weights set to null."""
    weight = finite_or_null("weight_pct").alias("weight_pct")
    return raw.select(
        "amfi_code", "portfolio_date", "stock_symbol", "sector", weight
    ).distinct()


def get_current_portfolios(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the long positions in each fund's latest snapshot, up to ``as_of`` if given."""
    holdings = raw.filter(col("portfolio_date") <= as_of) if as_of else raw
    latest_dates = holdings.groupBy("amfi_code").agg(
        F.max("portfolio_date").alias("portfolio_date")
    )
    snapshots = holdings.join(
        latest_dates, ["amfi_code", "portfolio_date"], "left_semi"
    )
    return deduplicate_holdings(snapshots).filter(col("weight_pct") > 0)
