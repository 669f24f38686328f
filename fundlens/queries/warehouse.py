"""Queries that load, update and validate a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.plans import assets, loading, updating
from fundlens.runtime import new_scratch_path
from fundlens.sources.folders import InputFolder
from fundlens.warehouse import rows, schema
from fundlens.warehouse.integrity import find_orphans
from fundlens.warehouse.store import Warehouse


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and return source, dropped and stored row counts per table."""
    return loading.load_warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"))


def load_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund dimension table and read it back."""
    return _build_warehouse(spark, data_dir, schema.DIM_FUND).read(schema.DIM_FUND)


def load_fact_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the NAV fact table and read it back."""
    return _build_warehouse(spark, data_dir, schema.FACT_NAV).read(schema.FACT_NAV)


def load_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction fact table and read it back."""
    return _build_warehouse(spark, data_dir, schema.FACT_TRANSACTIONS).read(
        schema.FACT_TRANSACTIONS
    )


def load_performance_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the performance and AUM fact tables and left-join them on fund code."""
    warehouse = _build_warehouse(
        spark, data_dir, schema.FACT_PERFORMANCE, schema.FACT_AUM
    )
    fact_aum = warehouse.read(schema.FACT_AUM)
    return warehouse.read(schema.FACT_PERFORMANCE).join(fact_aum, "amfi_code", "left")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund codes and dates that would be orphaned foreign keys in the fact tables."""
    inputs = InputFolder(spark, data_dir)
    inputs.require(*[spec.source for spec in schema.TABLES if spec.source])
    return find_orphans(
        lambda spec: rows.derive(spec, rows.read_table_source(inputs, spec))
    )


def append_transaction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty transaction fact table by arrival year and return the batch ledger."""
    return updating.backfill_transactions(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )


def merge_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the distributor files into the transaction fact table and return the updated table."""
    warehouse = _build_warehouse(spark, data_dir, schema.FACT_TRANSACTIONS)
    quarantine_dir = new_scratch_path(spark, "quarantine")
    return updating.merge_corrections(spark, data_dir, warehouse.path, quarantine_dir)


def upsert_nav_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched NAV histories into the NAV fact table and return the updated table."""
    warehouse = _build_warehouse(spark, data_dir, schema.FACT_NAV)
    quarantine_dir = new_scratch_path(spark, "quarantine")
    return updating.refresh_prices(spark, data_dir, warehouse.path, quarantine_dir)


def fund_aum_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each fund's month-end AUM, with changes split into flows and gains."""
    return assets.store_asset_history(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )


def run_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse, publish the standard reports and return their row counts."""
    warehouse = _build_warehouse(spark, data_dir, *schema.TABLES)
    return loading.run_warehouse_reports(
        spark, warehouse.path, new_scratch_path(spark, "reports")
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, *tables: schema.TableSpec
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    sources = loading.read_sources(InputFolder(spark, data_dir), tables)
    loading.load_tables(warehouse, tables, sources)
    return warehouse
