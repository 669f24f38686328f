"""Content-addressed cache that persists results across runs, keyed by the input text's digest."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline, lit, sha2, unhex

from fundlens.llm.key_filter import FILTER_CAPACITY, split_by_bloom_filter
from fundlens.llm.texts import normalize_text
from fundlens.sources import storage


@dataclass(frozen=True)
class ContentStore:
    """An append-only Parquet directory of entries with the given ``schema`` (DDL).

    Each entry is determined by its key, so an interrupted run can only leave missing or duplicate
    entries. The next run backfills the missing ones, and readers deduplicate by aggregating.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str

    def entries(self) -> DataFrame:
        """Return all stored entries."""
        if not storage.list_names(self.spark, self.folder):
            return self.spark.range(0).select(
                inline(lit(None).cast(self._array_type()))
            )
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def complete(
        self,
        df: DataFrame,
        digest_stats: DataFrame,
        compute: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run ``compute`` on any pending texts (see :func:`get_pending_texts`) and append the result.

        Existing entries are never modified.
        """
        if not digest_stats.filter(col("task").isNotNull()).isEmpty():
            compute(get_pending_texts(df, digest_stats)).write.mode("append").parquet(
                self.folder
            )

    def _array_type(self) -> str:
        return f"array<struct<{self.schema}>>"


def content_digest() -> Column:
    """Return the SHA-256 digest of the full text as 32 bytes."""
    return unhex(sha2(normalize_text(), 256))


def get_pending_texts(
    df: DataFrame, digest_stats: DataFrame, capacity: int = FILTER_CAPACITY
) -> DataFrame:
    """Return ``digest``, ``text`` and ``task`` for each distinct text in ``df`` with a pending task.

    ``digest_stats`` must be materialized and have one row per ``digest`` in ``df``, with its
    ``n_rows`` and pending ``task``, or null. Bloom filters resolve most texts map-side: those
    without a task are dropped, and unique texts with the most common task pass through without a
    shuffle. Only the rest are shuffled, after deduplication within each partition.

    More than ``capacity`` exceptions would saturate the second filter, so in that case its scan is
    skipped and all pending texts are shuffled. The result is the same.
    """
    task = col("task")
    pending = digest_stats.filter(task.isNotNull()).select("digest", "task")
    hashed_texts = df.select(
        content_digest().alias("digest"), normalize_text().alias("text")
    )
    candidates, _ = split_by_bloom_filter(hashed_texts, pending, "digest")

    def deduplicate_and_join_tasks(texts: DataFrame) -> DataFrame:
        return texts.dropDuplicates(["digest"]).join(pending, "digest")

    most_common = pending.groupBy(task).count().orderBy(desc("count"), task).first()
    default_task = lit(most_common.task if most_common else None).cast(
        digest_stats.schema["task"].dataType
    )
    exceptions = digest_stats.filter(
        task.isNull() | (task != default_task) | (col("n_rows") > 1)
    )
    if exceptions.count() > capacity:
        return deduplicate_and_join_tasks(candidates)
    possible_exceptions, passthrough = split_by_bloom_filter(
        candidates, exceptions, "digest"
    )
    return passthrough.withColumn("task", default_task).unionByName(
        deduplicate_and_join_tasks(possible_exceptions)
    )
