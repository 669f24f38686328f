"""Ingest price-service responses and distributor transaction files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fundlens.runtime import cached, materialize
from fundlens.sources import distributor_files, payloads, storage
from fundlens.sources.csv_files import csv_writer, read_output_csv
from fundlens.sources.folders import InputFolder, OutputFolder
from fundlens.sources.schemas import NAV_PAYLOADS, TRANSACTION_FILES, Layout

log = logging.getLogger(__name__)

FETCHED_PRICES = Layout(
    "fetched_prices",
    {
        "scheme_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "date": "string",
        "nav": "string",
        "fetched_at": "timestamp",
        "fetch_id": "bigint",
    },
)


def ingest_nav_payloads(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> DataFrame:
    """Store each fund's latest fetched NAV history and return all stored histories.

    ``fetched_prices`` is written as CSV, partitioned by fund. A partition is overwritten only by a
    successful fetch at least as recent as the stored one. Failed fetches are quarantined in
    ``unusable_fetches``.
    """
    path = storage.join(processed_dir, FETCHED_PRICES.name)
    with cached(
        payloads.parse_fetches(InputFolder(spark, raw_dir).read(NAV_PAYLOADS))
    ) as fetches:
        failed_fetches = payloads.get_failed_fetches(fetches)
        OutputFolder(spark, processed_dir).set_aside("unusable_fetches", failed_fetches)
        histories = payloads.get_latest_histories(fetches, "fetch_id")
        if storage.exists(spark, path):
            histories = _drop_stale_histories(
                histories, read_output_csv(spark, path, FETCHED_PRICES.ddl)
            )
        writer = csv_writer(histories, compress=True).partitionBy("scheme_code")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)
    return read_fetched_prices(spark, processed_dir)


def read_fetched_prices(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the NAV histories stored by :func:`ingest_nav_payloads`."""
    path = storage.join(processed_dir, FETCHED_PRICES.name)
    histories = read_output_csv(spark, path, FETCHED_PRICES.ddl)
    return histories.select(*FETCHED_PRICES.columns).drop("fetch_id")


def audit_transaction_files(
    spark: SparkSession, raw_dir: str, quarantine_dir: str
) -> DataFrame:
    """Audit every distributor file and line, and return the audit report.

    Rejected lines are written to ``refused_lines``. The report, which also lists skipped, empty
    and rejected files, is written to ``file_audit``.
    """
    files = InputFolder(spark, raw_dir).read(TRANSACTION_FILES)
    quarantine = OutputFolder(spark, quarantine_dir)
    with cached(distributor_files.parse_lines(files)) as lines:
        quarantine.write_parquet(
            "refused_lines", distributor_files.get_rejected_lines(lines)
        )
        audit = quarantine.write_parquet(
            "file_audit", distributor_files.audit_files(files, lines)
        )
    if unread_count := audit.filter(col("status") != distributor_files.READ).count():
        log.warning(
            "%d files were not read; see file_audit in %s", unread_count, quarantine_dir
        )
    return audit


def _drop_stale_histories(histories: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop histories older than the fund's stored fetch. The higher ``fetch_id`` wins ties."""
    fetch_version = struct("fetched_at", "fetch_id")
    stored_versions = materialize(
        existing_df.groupBy("scheme_code").agg(F.max(fetch_version).alias("stored"))
    )
    return (
        histories.join(stored_versions, "scheme_code", "left")
        .filter(col("stored").isNull() | (fetch_version >= col("stored")))
        .drop("stored")
    )
