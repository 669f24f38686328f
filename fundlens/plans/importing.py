"""Append an externally produced CSV dataset to a warehouse table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fundlens.errors import ConstraintError, LayoutError
from fundlens.functions.numbers import finite_or_null
from fundlens.functions.vocabulary import respelled_type, standard_kyc
from fundlens.operators.conform import (
    project_to_schema,
    rename_aliases,
    cast_failure_reason,
)
from fundlens.operators.joins import join_aggregate
from fundlens.runtime import materialize
from fundlens.sources import storage
from fundlens.sources.csv_files import ORIGIN_COLUMN, read_records
from fundlens.sources.folders import OutputFolder
from fundlens.sources.tables import APPEND, Table
from fundlens.warehouse import schema
from fundlens.warehouse.constraints import (
    DUPLICATE_CANDIDATE_COLUMN,
    MAX_ROWS_SHOWN,
    validate,
)
from fundlens.warehouse.schema import TableSpec
from fundlens.warehouse.store import Warehouse, reconcile_counts

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "quarantine"

_VALUE_NORMALIZERS = {"transaction_type": respelled_type, "kyc_status": standard_kyc}
_REASON_COLUMN = "_reason"


def load_csv_dataset(
    spark: SparkSession,
    csv_path: str,
    warehouse_dir: str,
    table: str,
    date_column: str | None = None,
) -> DataFrame:
    """Append a CSV file or folder to a warehouse table and return the updated table.

    Header matching ignores case and surrounding whitespace and resolves aliases. ``date_column``
    names the source column for the table's date. Rows are not cleaned: duplicates are kept and
    unparseable dates become null. Facts without an ID column get new negative surrogate IDs, so
    loading such a dataset twice appends it twice.

    Records that are malformed, contain an unparseable number or lack a required value are written
    to the warehouse's ``quarantine`` folder. A disallowed value or duplicate key fails the load
    and leaves the table unchanged. A missing input is logged and skipped.
    """
    spec = {spec.name: spec for spec in schema.TABLES}.get(table)
    if spec is None:
        raise LayoutError(f"The warehouse has no table {table}")
    target = Warehouse(spark, warehouse_dir).table(spec)
    if not storage.exists(spark, csv_path):
        log.warning("%s is missing and is skipped", csv_path)
        return target.read()

    records = _rename_to_table_columns(
        read_records(spark, str(csv_path)), spec, date_column
    )
    needs_ids = spec in schema.FACTS and spec.key[0] not in records.columns
    required = spec.required if needs_ids else (*spec.key, *spec.required)
    staged_df = materialize(_cast_and_validate(records, spec, required))
    valid_df = staged_df.filter(col(_REASON_COLUMN).isNull())
    valid_df = (
        _assign_surrogate_ids(valid_df, target)
        if needs_ids
        else _require_new_keys(valid_df, target)
    )
    validate(valid_df.drop(ORIGIN_COLUMN, _REASON_COLUMN), spec)

    rejected_df = staged_df.filter(col(_REASON_COLUMN).isNotNull()).select(
        f"{ORIGIN_COLUMN}.file",
        f"{ORIGIN_COLUMN}.record",
        col(_REASON_COLUMN).alias("reason"),
    )
    quarantine = OutputFolder(spark, storage.join(warehouse_dir, QUARANTINE_FOLDER))
    with target.writing(valid_df, APPEND, "csv") as commit:
        written_count = commit.row_count + quarantine.set_aside(
            f"{table}-{commit.folder}", rejected_df
        )
        reconcile_counts(
            spec, "read", staged_df.count(), "added or quarantined", written_count
        )
    target.compact_if_due()
    return target.read()


def _rename_to_table_columns(
    records: DataFrame, spec: TableSpec, date_column: str | None
) -> DataFrame:
    if date_column is None:
        return rename_aliases(records, spec.columns)
    table_date_columns = [
        name for name, data_type in spec.columns.items() if data_type == "date"
    ]
    headers = [name.strip().lower() for name in records.drop(ORIGIN_COLUMN).columns]
    if not table_date_columns:
        raise LayoutError(f"{spec.name} has no date column")
    if headers and date_column.strip().lower() not in headers:
        raise LayoutError(
            f"None of the columns {headers} is the date column {date_column!r}"
        )
    return rename_aliases(records, spec.columns, {date_column: table_date_columns[0]})


def _cast_and_validate(
    records: DataFrame, spec: TableSpec, required: tuple[str, ...]
) -> DataFrame:
    """Cast records to the table schema and tag rejected ones with their reason and origin."""
    non_date_types = {
        name: data_type
        for name, data_type in spec.columns.items()
        if data_type != "date"
    }
    parse_error = coalesce(
        f"{ORIGIN_COLUMN}.flaw", cast_failure_reason(records, non_date_types)
    )
    columns = {
        **spec.columns,
        _REASON_COLUMN: "string",
        ORIGIN_COLUMN: dict(records.dtypes)[ORIGIN_COLUMN],
    }
    normalized_columns: dict[str, Column] = {
        **{
            name: finite_or_null(name)
            for name in non_date_types
            if non_date_types[name] == "double"
        },
        **{
            name: normalize(name)
            for name, normalize in _VALUE_NORMALIZERS.items()
            if name in spec.columns
        },
    }
    null_checks = [when(col(name).isNull(), f"missing_{name}") for name in required]
    return (
        project_to_schema(records.withColumn(_REASON_COLUMN, parse_error), columns)
        .withColumns(normalized_columns)
        .withColumn(_REASON_COLUMN, coalesce(_REASON_COLUMN, *null_checks))
        .withColumn(
            ORIGIN_COLUMN, when(col(_REASON_COLUMN).isNotNull(), col(ORIGIN_COLUMN))
        )
    )


def _assign_surrogate_ids(staged_df: DataFrame, target: Table) -> DataFrame:
    """Assign negative IDs below the lowest stored ID, based on row position in the staged files.

    IDs from other sources are positive, so later loads cannot collide with these.
    """
    [key] = target.layout.key
    min_id = min(target.read().agg(F.min(key)).first()[0] or 0, 0)
    indexed_df = staged_df.withColumns(
        {"_file": col("_metadata.file_name"), "_place": col("_metadata.row_index")}
    )
    # This unpartitioned window processes only one row per file.
    end_offset = F.sum(F.max("_place") + 1).over(Window.orderBy("_file"))
    offsets = indexed_df.groupBy("_file").agg(end_offset.alias("_end"))
    id_columns = {
        key: min_id - col("_end") + col("_place"),
        DUPLICATE_CANDIDATE_COLUMN: lit(False),
    }
    return (
        join_aggregate(indexed_df, offsets, "_file")
        .withColumns(id_columns)
        .drop("_file", "_place", "_end")
    )


def _require_new_keys(df: DataFrame, target: Table) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ConstraintError`` if any key is already in the target."""
    key = list(target.layout.key)
    existing_df = target.read(within=target.reach_of(df))
    if (
        conflicts := existing_df.join(df, key, "left_semi")
        .select(key)
        .take(MAX_ROWS_SHOWN)
    ):
        raise ConstraintError(
            f"{target.layout.name} already holds keys such as {conflicts}"
        )
    return df
