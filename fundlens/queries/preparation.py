"""Queries that ingest, profile, validate and clean raw data."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.cleaning.funds import RETURN_COLUMNS
from fundlens.cleaning.prices import find_conflicting_prices, deduplicate_deliveries
from fundlens.plans import cleaning, ingestion, inspection
from fundlens.quality import price_feed
from fundlens.runtime import new_scratch_path
from fundlens.sources import distributor_files, schemas
from fundlens.sources.folders import InputFolder, OutputFolder


def ingest_nav_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fund's latest fetched NAV history to its own CSV directory and return the rows."""
    return ingestion.ingest_nav_payloads(
        spark, data_dir, new_scratch_path(spark, "processed")
    )


def conform_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted distributor file records, conformed to the transaction fact schema."""
    files = InputFolder(spark, data_dir).read(schemas.TRANSACTION_FILES)
    return distributor_files.get_accepted_lines(distributor_files.parse_lines(files))


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and line counts of each distributor file."""
    quarantine_dir = new_scratch_path(spark, "quarantine")
    return ingestion.audit_transaction_files(spark, data_dir, quarantine_dir).drop(
        "file_name"
    )


def profile_raw_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw dataset's column types, missing values, size and duplicates."""
    return inspection.profile_raw_folder(spark, data_dir)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognised transaction types and KYC statuses, with sample transactions."""
    return inspection.check_vocabulary(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the warehouse's source datasets."""
    return inspection.check_keys(spark, data_dir)


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (fund, date) pairs with conflicting valid prices."""
    raw_prices = InputFolder(spark, data_dir).read(schemas.NAV_HISTORY)
    return find_conflicting_prices(deduplicate_deliveries(raw_prices))


def price_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late arrivals, gaps, stale prices and suspicious jumps in each fund's series."""
    raw_prices = InputFolder(spark, data_dir).read(schemas.NAV_HISTORY)
    return price_feed.price_feed_health(deduplicate_deliveries(raw_prices))


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per fund and calendar day, as written to the processed directory."""
    return _cleaned(spark, data_dir, schemas.NAV_HISTORY)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid transactions with standardised dates, types and KYC statuses.

    Duplicates are retained.
    """
    return _cleaned(spark, data_dir, schemas.INVESTOR_TRANSACTIONS).drop("received_at")


def clean_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric scheme returns, expense ratios and an expense ratio anomaly flag."""
    return _cleaned(spark, data_dir, schemas.SCHEME_PERFORMANCE).select(
        "amfi_code",
        "scheme_name",
        *RETURN_COLUMNS,
        "expense_ratio",
        "expense_ratio_anomaly"
    )


def _cleaned(spark: SparkSession, data_dir: str, layout: schemas.Layout) -> DataFrame:
    raw_df = InputFolder(spark, data_dir).read_as_delivered(layout)
    return cleaning.clean_dataset(layout.name, raw_df, OutputFolder.scratch(spark))
