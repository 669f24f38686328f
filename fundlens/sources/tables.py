"""Parquet tables with atomic commits.

Each write goes to a new folder and is then published by an empty marker file named after it.
Readers only follow commit markers, so a job that fails midway leaves the table unchanged, and a
DataFrame read before a commit keeps its snapshot. A table supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache, reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, floor, lit, pmod

from fundlens.errors import ConcurrentWriteError
from fundlens.operators.conform import project_to_schema
from fundlens.operators.ranking import first_per_group
from fundlens.sources import storage
from fundlens.sources.schemas import Layout

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

# Once a table has this many live commits, the most recent ones are compacted into one.
MAX_LIVE_COMMITS = 16

BUCKETS = 32

# Commit markers are paginated, so a write lists few files however long the table's history is.
_MARKERS_PER_PAGE = 32
_COMMIT_MARKER_FOLDER = "_commits"
_VERSION, _BUCKET = "_version", "_bucket"


class Commit(NamedTuple):
    """A single write to a table, which supersedes all earlier commits from version ``since`` on.

    ``label`` identifies the input batch that produced it.
    """

    version: int
    mode: str
    token: str
    since: int
    row_count: int
    label: str

    @property
    def folder(self) -> str:
        return f"{self.version:08d}-{self.mode}-{self.token}"

    @property
    def marker(self) -> str:
        return f"{self.folder}-{self.since}-{self.row_count}-{self.label}"

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        version, mode, token, since, row_count, label = marker.split("-", 5)
        return cls(int(version), mode, token, int(since), int(row_count), label)


class Table:
    """The table ``layout.name`` stored under ``folder``. Upserts match rows on ``layout.key``."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark = spark
        self.path = storage.join(folder, layout.name)
        self.layout = layout

    def last_commit(self) -> Commit | None:
        """Return the latest published commit, or None if there is none."""
        # Page numbers are contiguous, so an exponential search finds the last one.
        page, step = 0, 1
        while step:
            found = storage.exists(self.spark, self._page_folder(page + step))
            page, step = (page + step, step * 2) if found else (page, step // 2)
        commits = self._page(page) or self._page(page - 1)
        return commits[max(commits)] if commits else None

    def live_commits(self, as_of: Commit | None = None) -> list[Commit]:
        """Return the commits that make up the table, oldest first, skipping superseded ones."""
        load_page = cache(self._page)
        commit = as_of or self.last_commit()
        live = []
        while commit:
            live.append(commit)
            prev_version = commit.since - 1
            commit = (
                load_page(prev_version // _MARKERS_PER_PAGE)[prev_version]
                if prev_version
                else None
            )
        return live[::-1]

    def read(
        self, after: Commit | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one as of commit ``after``, which may be unpublished.

        ``within`` is an optional pruning predicate from :meth:`reach_of`.
        """
        return self._combine(self.live_commits(after), within)

    def reach_of(self, df: DataFrame) -> Column | None:
        """Build a pruning predicate for the buckets and value range that can match ``df``."""
        if not self.layout.bucketed_by:
            return None
        column = self.layout.bucketed_by.column
        buckets, min_value, max_value = df.agg(
            collect_set(self._bucket()), F.min(column), F.max(column)
        ).first()
        return col(_BUCKET).isin(buckets) & col(column).between(min_value, max_value)

    def size_after(self, commit: Commit) -> int:
        """Return the row count as of a commit, from metadata unless upserts require a scan."""
        live = self.live_commits(commit)
        if any(live_commit.mode == UPSERT for live_commit in live):
            return self.read(commit).count()
        return sum(live_commit.row_count for live_commit in live)

    @contextmanager
    def writing(
        self, df: DataFrame, mode: str, label: str = "", since: int | None = None
    ) -> Iterator[Commit]:
        """Stage ``df``, matching columns by name, and commit if the block exits without an error.

        The yielded commit holds the row count of the staged files, for the caller to validate.
        """
        previous = self.last_commit()
        version = previous.version + 1 if previous else 1
        since = 1 if mode == REPLACE else since or version
        commit = Commit(version, mode, uuid.uuid4().hex, since, 0, label)
        self._save(df, commit)
        commit = commit._replace(row_count=self._scan([commit]).count())
        yield commit
        if self.last_commit() != previous:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write; run the job again"
            )
        page_folder = self._page_folder(version // _MARKERS_PER_PAGE)
        storage.create_marker(self.spark, storage.join(page_folder, commit.marker))

    def write(
        self, df: DataFrame, mode: str, label: str = "", since: int | None = None
    ) -> Commit:
        """Write and commit ``df``."""
        with self.writing(df, mode, label, since) as commit:
            return commit

    def write_once(self, df: DataFrame, mode: str, label: str) -> None:
        """Write a batch unless the latest commit has the same label, making retries idempotent."""
        latest_commit = self.last_commit()
        if latest_commit is None or latest_commit.label != label:
            self.write(df, mode, label)
            self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact recent commits once ``MAX_LIVE_COMMITS`` is reached, keeping the latest label."""
        live = self.live_commits()
        if len(live) < MAX_LIVE_COMMITS:
            return
        to_compact = live[
            -count_writes_to_compact([commit.row_count for commit in live]) :
        ]
        has_upserts = any(commit.mode == UPSERT for commit in live)
        mode = REPLACE if to_compact == live else UPSERT if has_upserts else APPEND
        self.write(self._combine(to_compact), mode, live[-1].label, to_compact[0].since)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are left for a retention policy."""
        live_folders = {commit.folder for commit in self.live_commits()}
        names = storage.list_names(self.spark, self.path)
        return [
            storage.join(self.path, name) for name in names if name not in live_folders
        ]

    def _page_folder(self, page: int) -> str:
        return storage.join(self.path, _COMMIT_MARKER_FOLDER, f"{page:06d}")

    def _page(self, page: int) -> dict[int, Commit]:
        commits = map(
            Commit.from_marker, storage.list_names(self.spark, self._page_folder(page))
        )
        return {commit.version: commit for commit in commits}

    def _bucket(self) -> Column:
        column, width = self.layout.bucketed_by
        return pmod(floor(col(column) / width), lit(BUCKETS)).cast("int")

    def _save(self, df: DataFrame, commit: Commit) -> None:
        df = project_to_schema(df, self.layout.columns).withColumn(
            _VERSION, lit(commit.version)
        )
        partition_columns = []
        if self.layout.bucketed_by:
            df = df.withColumn(_BUCKET, self._bucket())
            partition_columns = [_BUCKET]
        if self.layout.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *self.layout.sorted_by)
        df.write.partitionBy(partition_columns).parquet(
            storage.join(self.path, commit.folder)
        )

    def _combine(
        self, commits: Sequence[Commit], within: Column | None = None
    ) -> DataFrame:
        base_commits = list(takewhile(lambda commit: commit.mode != UPSERT, commits))
        df = self._scan(base_commits, within)
        if delta_commits := commits[len(base_commits) :]:
            changes_df = self._scan(delta_commits, within)
            unchanged_df = df.join(changes_df, list(self.layout.key), "left_anti")
            if len(delta_commits) > 1:
                changes_df = first_per_group(
                    changes_df, self.layout.key, [desc(_VERSION)]
                )
            df = unchanged_df.unionByName(changes_df)
        return df.select(*self.layout.columns)

    def _scan(
        self, commits: Sequence[Commit], within: Column | None = None
    ) -> DataFrame:
        storage_layout = Layout(
            self.layout.name, {**self.layout.columns, _VERSION: "int", _BUCKET: "int"}
        )
        if not commits:
            return project_to_schema(
                self.spark.range(0).limit(0), storage_layout.columns
            )
        folders = [storage.join(self.path, commit.folder) for commit in commits]
        df = reduce(
            DataFrame.union,
            map(self.spark.read.schema(storage_layout.ddl).parquet, folders),
        )
        return df if within is None else df.filter(within)


def count_writes_to_compact(row_counts: Sequence[int]) -> int:
    """Return how many of the most recent commits to compact.

    Starts with two and adds older commits while each is at most twice the size of those selected.
    A large commit is therefore not compacted until a comparable volume has been written after it,
    so each row is rewritten only a logarithmic number of times.
    """
    count = 2
    while count < len(row_counts) and row_counts[-count - 1] <= 2 * sum(
        row_counts[-count:]
    ):
        count += 1
    return count
