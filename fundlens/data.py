"""Data access layer that provides the input DataFrames for the analyses."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.funds import get_fund_attributes, deduplicate_holdings
from fundlens.cleaning.prices import calendar_returns, get_published_prices
from fundlens.cleaning.transactions import (
    select_cleaned_columns,
    deduplicate_transactions,
)
from fundlens.operators.conform import rename_aliases
from fundlens.sources import schemas
from fundlens.sources.folders import InputFolder
from fundlens.warehouse.rows import conform
from fundlens.warehouse.schema import DIM_FUND, FACT_NAV, FACT_TRANSACTIONS
from fundlens.warehouse.store import Warehouse


class FundData(InputFolder):
    """A folder of raw datasets, cleaned on read.

    Deduplicating prices or transactions requires a full-table shuffle. If a warehouse loaded from
    the same folder is provided, its fact tables are read instead.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
    ):
        super().__init__(spark, raw_dir)
        self.warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def master(self) -> DataFrame:
        """Return the raw fund master."""
        return self.read(schemas.FUND_MASTER)

    def funds(self, *columns: str) -> DataFrame:
        """Return the fund dimension with its required columns and the given fund master columns."""
        return conform(
            get_fund_attributes(self.master(), *DIM_FUND.required, *columns), DIM_FUND
        )

    def indices(self) -> DataFrame:
        """Return the raw benchmark index closes."""
        return self.read(schemas.BENCHMARK_INDICES)

    def holdings(self) -> DataFrame:
        """Return deduplicated holdings per fund and snapshot."""
        return deduplicate_holdings(self.read(schemas.PORTFOLIO_HOLDINGS))

    def prices(self) -> DataFrame:
        """Return one published price per fund and day."""
        if self.warehouse:
            return rename_aliases(self.warehouse.read(FACT_NAV), ["date"]).drop(
                "nav_id"
            )
        return get_published_prices(self.read(schemas.NAV_HISTORY))

    def calendar_returns(self) -> DataFrame:
        """Compute the daily return per fund and calendar day."""
        return calendar_returns(self.prices())

    def transactions(self, *columns: str) -> DataFrame:
        """Return cleaned, deduplicated transactions with their ID and the given columns."""
        if self.warehouse and all(
            name in FACT_TRANSACTIONS.columns for name in columns
        ):
            return self.warehouse.read(FACT_TRANSACTIONS).select(
                "transaction_id", *columns
            )
        return deduplicate_transactions(
            self.read(schemas.INVESTOR_TRANSACTIONS), *columns
        )

    def transactions_with_repeats(self, *columns: str) -> DataFrame:
        """Return transactions cleaned without a shuffle, for analyses unaffected by duplicates."""
        return select_cleaned_columns(
            self.read(schemas.INVESTOR_TRANSACTIONS), *columns
        )
