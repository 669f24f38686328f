"""Read job inputs from, and write job outputs to, folders of named datasets.

A dataset is a file, or a folder of part files, named ``<name>.csv`` or ``<name>.parquet``.
"""

import logging
import re
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fundlens.errors import LayoutError, MissingInputError
from fundlens.operators.conform import (
    cast_columns,
    project_to_schema,
    rename_aliases,
    cast_failure_reason,
)
from fundlens.operators.ranking import with_row_ids
from fundlens.runtime import (
    run_concurrently,
    new_scratch_path,
    enable_skew_join_optimization,
)
from fundlens.sources import csv_files, storage
from fundlens.sources.csv_files import ORIGIN_COLUMN, csv_writer, read_output_csv
from fundlens.sources.schemas import Layout

log = logging.getLogger(__name__)


class InputFolder:
    """Reads datasets using their declared layouts.

    Names may have a numeric prefix and a ``_cleaned`` suffix, so ``01_fund_master.csv``
    and ``fund_master_cleaned.csv`` both resolve to the fund master.

    Malformed CSV records are dropped, and values that fail to cast are read as null. Both are
    logged as warnings, and written to ``<name>_flaws`` if a ``quarantine`` folder is given.
    """

    def __init__(
        self, spark: SparkSession, path: str, quarantine: "OutputFolder | None" = None
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.path = str(path)
        self.quarantine = quarantine
        self._opened: dict[str, DataFrame] = {}

    def available(self, layouts: Iterable[Layout]) -> list[Layout]:
        """Return the layouts whose datasets exist, logging a warning for each missing one."""
        found = []
        for layout in layouts:
            if self._entries_of(layout):
                found.append(layout)
            else:
                log.warning(
                    "%s is missing from %s and is skipped", layout.name, self.path
                )
        return found

    def require(self, *layouts: Layout) -> None:
        """Load the datasets and validate their headers, reporting all missing datasets together."""
        missing = [layout.name for layout in layouts if not self._entries_of(layout)]
        if missing:
            raise MissingInputError(
                f"No CSV or Parquet dataset in {self.path} for: {', '.join(missing)}"
            )
        to_load = [layout for layout in layouts if layout.name not in self._opened]
        loaders = {
            layout.name: partial(self._open_declared, layout) for layout in to_load
        }
        self._opened.update(run_concurrently(self.spark, loaders))

    def read_as_delivered(self, layout: Layout) -> DataFrame:
        """Read exactly the source columns, renaming and casting those declared in the layout."""
        self.require(layout)
        return _drop_malformed(self._opened[layout.name])

    def read_identified(self, layout: Layout) -> DataFrame:
        """Read the source columns, adding the layout's generated ID column if it is missing.

        Without source IDs, duplicates look the same as legitimate identical rows, so all rows count.
        """
        df = self.read_as_delivered(layout)
        if layout.generated_id and layout.generated_id not in df.columns:
            return with_row_ids(df, layout.generated_id)
        return df

    def read(self, layout: Layout) -> DataFrame:
        """Read exactly the declared columns, filling missing optional ones with null."""
        return project_to_schema(self.read_identified(layout), layout.columns)

    def other_csv_names(self, known_layouts: Iterable[Layout]) -> list[str]:
        """Return the names of the CSV datasets that match none of the known layouts."""
        known_entries = {
            entry for layout in known_layouts for entry in self._entries_of(layout)
        }
        return [
            entry.removesuffix(".csv")
            for entry in self._entries
            if entry.endswith(".csv") and entry not in known_entries
        ]

    def read_other_csv(self, name: str) -> DataFrame:
        """Read a CSV dataset that has no declared layout, with all columns as strings."""
        self._opened[name] = self._checked(name, self._open(f"{name}.csv"), {})
        return _drop_malformed(self._opened[name])

    def count_records(self, name: str) -> int:
        """Count the records in a previously loaded dataset, including malformed ones."""
        return self._opened[name].count()

    @cached_property
    def _entries(self) -> list[str]:
        return storage.list_names(self.spark, self.path)

    def _entries_of(self, layout: Layout) -> list[str]:
        pattern = re.compile(
            rf"(\d+_)?{re.escape(layout.name)}(_cleaned)?\.(csv|parquet)"
        )
        return [entry for entry in self._entries if pattern.fullmatch(entry)]

    def _open_declared(self, layout: Layout) -> DataFrame:
        entry, *duplicates = self._entries_of(layout)
        if duplicates:
            raise LayoutError(
                f"{layout.name} is in {self.path} twice: {entry} and {duplicates[0]}"
            )
        df = rename_aliases(self._open(entry), layout.columns)
        missing = [name for name in layout.columns if name not in df.columns]
        if missing_required := [name for name in missing if name in layout.required]:
            raise LayoutError(
                f"{entry} in {self.path} lacks the columns {', '.join(missing_required)}"
            )
        if missing:
            log.warning(
                "%s in %s comes without %s", entry, self.path, ", ".join(missing)
            )
        return self._checked(layout.name, df, layout.columns)

    def _checked(
        self, name: str, df: DataFrame, column_types: Mapping[str, str]
    ) -> DataFrame:
        if ORIGIN_COLUMN in df.columns:
            invalid_df = csv_files.filter_malformed(
                df, cast_failure_reason(df, column_types)
            )
            if self.quarantine:
                self.quarantine.set_aside(f"{name}_flaws", invalid_df)
            elif counts := dict(invalid_df.groupBy("reason").count().collect()):
                log.warning("%s in %s has flawed records: %s", name, self.path, counts)
        return cast_columns(df, column_types)

    def _open(self, entry: str) -> DataFrame:
        path = storage.join(self.path, entry)
        if entry.endswith(".csv"):
            return csv_files.read_records(self.spark, path)
        return self.spark.read.parquet(path)


class OutputFolder:
    """Writes named datasets in overwrite mode and reads them back from storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "OutputFolder":
        """Return a new, empty output folder under the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "output"))

    def write_csv(self, name: str, df: DataFrame, compress: bool = False) -> DataFrame:
        """Write ``<name>.csv``, with a header in every part file."""
        path = storage.join(self.path, f"{name}.csv")
        csv_writer(df, compress).mode("overwrite").save(path)
        return read_output_csv(self.spark, path, df.schema)

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet``."""
        path = storage.join(self.path, f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def set_aside(self, name: str, df: DataFrame) -> int:
        """Quarantine rows for review and return their count, logging a warning if there are any."""
        if count := self.write_parquet(name, df).count():
            log.warning("%d rows were written to %s in %s", count, name, self.path)
        return count

    def publish(
        self, datasets: Mapping[str, DataFrame], as_csv: Collection[str] = ()
    ) -> dict[str, int]:
        """Write the datasets concurrently and return the row count read back from each."""

        def write_and_count(name: str) -> int:
            write = self.write_csv if name in as_csv else self.write_parquet
            return write(name, datasets[name]).count()

        actions = {name: partial(write_and_count, name) for name in datasets}
        return run_concurrently(self.spark, actions)


def _drop_malformed(df: DataFrame) -> DataFrame:
    return csv_files.filter_well_formed(df) if ORIGIN_COLUMN in df.columns else df
