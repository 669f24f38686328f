"""Profile a raw folder and run data-quality checks before cleaning."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from fundlens.plans.summaries import summary
from fundlens.quality import violations
from fundlens.quality.profile import PROFILE_SCHEMA, profile_dataset
from fundlens.runtime import run_concurrently, small_tasks
from fundlens.sources import schemas
from fundlens.sources.folders import InputFolder, OutputFolder

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3

# Warehouse source datasets. Each is keyed by an ID; the NAV history key also includes the date.
KEYED_DATASETS = (
    schemas.FUND_MASTER,
    schemas.SCHEME_PERFORMANCE,
    schemas.INVESTOR_TRANSACTIONS,
    schemas.NAV_HISTORY,
)


def profile_raw_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per column of each flat dataset, with missing-value and duplicate-row counts.

    Logs sample rows and warns about missing datasets, missing values and duplicates.
    """
    inputs = InputFolder(spark, raw_dir)
    layouts = inputs.available(schemas.FLAT_DATASETS)
    inputs.require(*layouts)
    actions = {
        layout.name: partial(_profile_input, inputs, layout) for layout in layouts
    }
    with small_tasks(spark, *map(inputs.read_as_delivered, layouts)):
        profiles = run_concurrently(spark, actions).values()
    return summary(
        spark, [row for profile in profiles for row in profile], PROFILE_SCHEMA
    )


def check_vocabulary(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Return the raw transaction types and KYC statuses that need a synonym mapping or default.

    Counts of all values in both columns, recognized or not, are written to ``values_seen``.
    """
    raw_df = InputFolder(spark, raw_dir).read(schemas.INVESTOR_TRANSACTIONS)
    vocabularies = violations.TRANSACTION_VOCABULARIES
    value_counts = violations.count_values(raw_df, vocabularies)
    OutputFolder(spark, report_dir).write_parquet("values_seen", value_counts)
    unknown_values = violations.find_unknown_values(
        raw_df, "transaction_id", vocabularies
    )
    return unknown_values.withColumnRenamed("row_count", "transaction_count")


def check_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the duplicate keys in the warehouse sources, with their row and version counts.

    ``fetched_at`` is ignored, so a redelivered price counts as a duplicate, not a new version.
    """
    inputs = InputFolder(spark, raw_dir)
    inputs.require(*KEYED_DATASETS)

    def build_key_report(layout: schemas.Layout) -> DataFrame:
        duplicates = violations.find_duplicate_keys(
            inputs.read(layout).drop("fetched_at"), layout.key
        )
        key_date = col("date") if "date" in layout.key else lit(None).cast("date")
        return duplicates.select(
            lit(layout.name).alias("dataset"),
            col(layout.key[0]).alias("key_id"),
            key_date.alias("key_date"),
            "row_count",
            "versions",
        )

    return reduce(DataFrame.unionByName, map(build_key_report, KEYED_DATASETS))


def inspect_raw_folder(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Publish the profile, vocabulary and duplicate-key reports and return their row counts."""
    reports = {
        "profile": profile_raw_folder(spark, raw_dir),
        "domain_violations": check_vocabulary(spark, raw_dir, report_dir),
        "key_violations": check_keys(spark, raw_dir),
    }
    counts = OutputFolder(spark, report_dir).publish(reports)
    return summary(spark, counts.items(), "output_name string, row_count bigint")


def _profile_input(inputs: InputFolder, layout: schemas.Layout) -> list[Row]:
    df = inputs.read_as_delivered(layout)
    profile = profile_dataset(layout.name, df).take(len(df.columns))
    for sample in df.select(to_json(struct("*"))).take(SAMPLE_ROWS):
        log.info("%s sample: %s", layout.name, sample[0])
    if missing_counts := {
        row.column_name: row.missing_count for row in profile if row.missing_count
    }:
        log.warning("%s has missing values: %s", layout.name, missing_counts)
    if duplicate_count := profile[0].duplicate_rows:
        log.warning("%s has %d repeated rows", layout.name, duplicate_count)
    return profile
