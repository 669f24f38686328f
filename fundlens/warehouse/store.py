"""Warehouse storage. Every write is validated and its row counts reconciled before commit."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundlens.errors import MissingInputError, ReconciliationError
from fundlens.operators.conform import project_to_schema
from fundlens.runtime import materialize, enable_skew_join_optimization
from fundlens.sources.tables import APPEND, REPLACE, UPSERT, Table
from fundlens.warehouse.constraints import DUPLICATE_CANDIDATE_COLUMN, validate
from fundlens.warehouse.schema import TABLES, TableSpec

log = logging.getLogger(__name__)


class Warehouse:
    """Read and write access to the star schema tables under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.path = str(path)

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table and its commit history."""
        return Table(self.spark, self.path, spec)

    def loaded_table(self, spec: TableSpec) -> Table:
        """Return the table, raising :class:`MissingInputError` if it has not been loaded."""
        table = self.table(spec)
        if table.last_commit() is None:
            raise MissingInputError(f"{spec.name} has not been loaded into {self.path}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a previously loaded table."""
        return self.loaded_table(spec).read()

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for spec in TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)

    def replace(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite a table with ``df`` and return its row count."""
        incoming = materialize(_project_to_spec(df, spec))
        row_count = validate(incoming, spec)
        with self.table(spec).writing(incoming, REPLACE) as commit:
            reconcile_counts(spec, "offered", row_count, "stored", commit.row_count)
        return commit.row_count

    def append(self, spec: TableSpec, df: DataFrame, batch: str) -> int:
        """Append rows with new keys and return the number inserted.

        Existing rows are never modified, so reloading a batch inserts only its new rows.
        """
        table = self.table(spec)
        incoming = materialize(_project_to_spec(df, spec))
        existing = table.read(within=table.reach_of(incoming))
        if not existing.isEmpty():
            incoming = materialize(incoming.join(existing, list(spec.key), "left_anti"))
        row_count = validate(incoming, spec)
        if row_count or all(commit.label != batch for commit in table.live_commits()):
            with table.writing(incoming, APPEND, batch) as commit:
                reconcile_counts(spec, "offered", row_count, "added", commit.row_count)
        return row_count

    def merge(self, spec: TableSpec, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` by primary key and return each row's key with an ``is_new`` flag.

        Only the changes are written, and reads are pruned to the affected buckets and key range.
        """
        table = self.loaded_table(spec)
        key_columns = list(spec.key)
        incoming = materialize(_project_to_spec(changes, spec))
        row_count = validate(incoming, spec)
        scan_bounds = table.reach_of(incoming)
        existing_keys = table.read(within=scan_bounds).select(
            *key_columns, lit(False).alias("is_new")
        )
        merge_results = materialize(
            incoming.select(*key_columns)
            .join(existing_keys, key_columns, "left")
            .fillna(True)
        )
        with table.writing(incoming, UPSERT) as commit:
            inserted_count = (
                table.read(commit, scan_bounds).count() - existing_keys.count()
            )
            reconcile_counts(spec, "offered", row_count, "merged", commit.row_count)
            reconcile_counts(
                spec,
                "new",
                merge_results.filter("is_new").count(),
                "added",
                inserted_count,
            )
        table.compact_if_due()
        return merge_results


def reconcile_counts(
    spec: TableSpec, expected_label: str, expected: int, actual_label: str, actual: int
) -> None:
    """Log matching row counts, or raise :class:`ReconciliationError` to abort the write."""
    message = f"{spec.name}: {expected} rows {expected_label}, {actual} {actual_label}"
    if actual != expected:
        raise ReconciliationError(f"{message}; the table was left unchanged")
    log.info(message)


def _project_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    flag_schema = (
        {DUPLICATE_CANDIDATE_COLUMN: "boolean"}
        if DUPLICATE_CANDIDATE_COLUMN in df.columns
        else {}
    )
    return project_to_schema(df, {**spec.columns, **flag_schema})
