"""Maintain the funds' month-end AUM history table alongside the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlens.analytics.assets import compute_aum_history
from fundlens.analytics.positions import POSITION_COLUMNS
from fundlens.conventions import VALUATION_DATE
from fundlens.data import FundData
from fundlens.sources.schemas import INVESTOR_TRANSACTIONS, NAV_HISTORY, Layout
from fundlens.sources.tables import REPLACE, Table

ASSET_HISTORY = Layout(
    "fund_aum_history",
    {
        "amfi_code": "bigint",
        "date_key": "date",
        "net_units": "double",
        "aum_amount": "double",
        "net_flow": "double",
        "market_gain": "double",
    },
    key=("amfi_code", "date_key"),
)


def store_asset_history(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Rebuild ``fund_aum_history`` from transactions and prices, and return the written table.

    The table is replaced atomically. ``fact_aum``, which holds a rating agency's figures, is not
    modified.
    """
    data = FundData(spark, raw_dir)
    table = Table(spark, warehouse_dir, ASSET_HISTORY)
    data.require(INVESTOR_TRANSACTIONS, NAV_HISTORY)
    history = compute_aum_history(
        data.transactions(*POSITION_COLUMNS), data.read(NAV_HISTORY), as_of
    )
    return table.read(table.write(history, REPLACE))
