"""Top-N and ranking within groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fundlens.functions import ColumnOrName
from fundlens.runtime import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: str | None = None,
) -> DataFrame:
    """Add ``preceding``, the number of earlier rows in the group, and the group's ``total``.

    Keys must be non-null and ``order_by`` must have no ties. ``weight`` is an optional frequency
    weight column. Rows are range-partitioned and counted per partition, offset by the sizes of
    earlier partitions. Spark samples the range boundaries, so the partitions are materialized first.
    """
    row_weight = col(weight) if weight else lit(1)
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # This window processes at most one row per shuffle partition for each group.
    group_window = Window.partitionBy(*keys)
    offsets = partitioned.groupBy(*keys, "_range").agg(
        (
            F.sum(F.sum(row_weight)).over(group_window.orderBy("_range"))
            - F.sum(row_weight)
        ).alias("_offset"),
        F.sum(F.sum(row_weight)).over(group_window).alias("total"),
    )
    local_count = (
        F.sum(row_weight).over(Window.partitionBy(*keys, "_range").orderBy(*order_by))
        - row_weight
    )
    return (
        partitioned.withColumn("preceding", local_count)
        .join(offsets, [*keys, "_range"])
        .withColumn("preceding", col("preceding") + col("_offset"))
        .drop("_range", "_offset")
    )


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add deterministic, 1-based row IDs ordered by row content.

    Duplicate rows are ordered by an arbitrary tiebreaker, which does not affect the result.
    """
    sort_key = struct("*", monotonically_increasing_id().alias("_mark")).alias("row")
    ranked = with_running_count(materialize(df.select(sort_key)), [], ["row"])
    return ranked.select((col("preceding") + 1).alias(id_col), "row.*").drop("_mark")


def with_percentile_rank(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``percentile_rank`` in (0, 1] and ``peer_count``, the number of values in the group.

    The percentile rank is the 1-based ascending rank divided by ``peer_count``. Ties get their
    average rank, and each distinct value is ranked only once. Rows with a null key or value get
    nulls. ``df`` is scanned twice and should be materialized.
    """
    value_counts = (
        df.dropna(subset=[*keys, value_col]).groupBy(*keys, value_col).count()
    )
    average_rank = col("preceding") + (col("count") + 1) / 2
    ranks = with_running_count(value_counts, keys, [value_col], weight="count").select(
        *keys,
        value_col,
        col("total").alias("peer_count"),
        (average_rank / col("total")).alias("percentile_rank"),
    )
    return df.join(ranks, [*keys, value_col], "left")
