"""Run a full load of the warehouse and query its tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.conventions import VALUATION_DATE
from fundlens.operators.repeats import distinct_rows
from fundlens.plans.summaries import summary
from fundlens.runtime import run_concurrently
from fundlens.sources.folders import InputFolder, OutputFolder
from fundlens.warehouse import reports, schema
from fundlens.warehouse.integrity import find_orphans
from fundlens.warehouse.rows import derive, read_table_source
from fundlens.warehouse.schema import TableSpec
from fundlens.warehouse.store import Warehouse


def read_sources(
    inputs: InputFolder, tables: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Read the raw source of each table. Missing sources are logged and skipped.

    Raises an error if all sources are missing, since that indicates the wrong input folder.
    """
    layouts = {spec.source.name: spec.source for spec in tables if spec.source}.values()
    available = inputs.available(layouts)
    inputs.require(*(available or layouts))
    return {
        spec.name: read_table_source(inputs, spec)
        for spec in tables
        if spec.source is None or spec.source in available
    }


def load_tables(
    warehouse: Warehouse,
    tables: Sequence[TableSpec],
    sources: Mapping[str, DataFrame],
    as_of: date = VALUATION_DATE,
) -> dict[str, int]:
    """Recreate the tables, dimensions first, and return the number of rows stored in each.

    A table that has no source is recreated empty.
    """

    def load(spec: TableSpec) -> int:
        if spec.name not in sources:
            return warehouse.replace(spec, warehouse.spark.range(0))
        return warehouse.replace(spec, derive(spec, sources[spec.name], as_of))

    stored_counts = {}
    for table_group in (schema.DIMENSIONS, schema.FACTS):
        actions = {
            spec.name: partial(load, spec) for spec in table_group if spec in tables
        }
        stored_counts |= run_concurrently(warehouse.spark, actions)
    return stored_counts


def load_warehouse(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Rebuild the star schema and return distinct source, dropped and stored row counts per table.

    ``as_of`` is the date of the rating sheet. Each table is replaced atomically, so an interrupted
    load leaves no partially written tables and is safe to rerun. A table whose source is missing
    is recreated empty and reported with zero rows.
    """
    sources = read_sources(InputFolder(spark, raw_dir), schema.TABLES)
    load = partial(
        load_tables, Warehouse(spark, warehouse_dir), schema.TABLES, sources, as_of
    )
    count_actions = {
        spec.name: partial(_count_distinct, spec, sources[spec.name])
        for spec in schema.TABLES
        if spec.name in sources
    }
    source_counts = run_concurrently(spark, {"load": load, **count_actions})
    stored_counts = source_counts.pop("load")
    source_counts = dict.fromkeys(stored_counts, 0) | source_counts
    return summary(
        spark,
        [
            (name, count, count - stored_counts[name], stored_counts[name])
            for name, count in source_counts.items()
        ],
        "table_name string, source_rows bigint, rows_dropped bigint, rows_stored bigint",
    )


def run_warehouse_reports(
    spark: SparkSession, warehouse_dir: str, report_dir: str
) -> DataFrame:
    """Publish the ten standard warehouse reports and return their row counts.

    The six tables remain registered as views for ad hoc SQL queries.
    """
    Warehouse(spark, warehouse_dir).register_views()
    funds = spark.table("dim_fund")
    dates = spark.table("dim_date")
    transactions = spark.table("fact_transactions")
    ratings = spark.table("fact_performance")
    counts = OutputFolder(spark, report_dir).publish(
        {
            "top_funds_by_aum": reports.top_funds_by_aum(spark.table("fact_aum")),
            "monthly_average_nav": reports.monthly_average_nav(spark.table("fact_nav")),
            "sip_capital_by_year": reports.sip_capital_by_year(transactions, dates),
            "sales_by_state": reports.sales_by_state(transactions),
            "low_cost_funds": reports.low_cost_funds(ratings),
            "exposure_by_risk_grade": reports.exposure_by_risk_grade(
                transactions, funds
            ),
            "kyc_failed_transactions": reports.kyc_failed_transactions(transactions),
            "top_funds_by_5y_return": reports.top_funds_by_5y_return(ratings),
            "redemptions_by_fund": reports.redemptions_by_fund(transactions),
            "schemes_by_category": reports.schemes_by_category(funds),
        }
    )
    return summary(spark, counts.items(), "report_name string, row_count bigint")


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run a Spark SQL statement on the six warehouse tables."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(statement)


def check_foreign_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the fund codes and dates in the fact tables that have no matching dimension row."""
    return find_orphans(Warehouse(spark, warehouse_dir).read)


def _count_distinct(spec: TableSpec, source: DataFrame) -> int:
    """Count distinct rows. For the two large sources, compare only rows that may share a key."""
    if spec in (schema.FACT_NAV, schema.FACT_TRANSACTIONS):
        return distinct_rows(source, *spec.source.key).count()
    return source.distinct().count()
