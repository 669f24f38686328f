"""Profile a dataset's shape, missing values and duplicate rows."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnan,
    lit,
    posexplode,
    when,
    xxhash64,
)

from fundlens.operators.repeats import split_duplicate_candidates

PROFILE_SCHEMA = (
    "dataset string, column_name string, column_position int, data_type string,"
    " missing_count bigint, row_count bigint, column_count int, duplicate_rows bigint"
)


def profile_dataset(name: str, df: DataFrame) -> DataFrame:
    """Return one profile row per column, in ``PROFILE_SCHEMA``.

    Nulls, NaNs and empty strings count as missing. ``duplicate_rows`` is the total row count minus
    the distinct row count. Only rows that may share a hash are shuffled for comparison across all
    columns.
    """
    dtypes = {
        f"column_{index}": data_type for index, (_, data_type) in enumerate(df.dtypes)
    }
    candidates_df, unique_df = split_duplicate_candidates(
        df.toDF(*dtypes), _row_hash(dtypes)
    )
    candidate_counts = candidates_df.groupBy(*dtypes).agg(count("*").alias("copies"))
    distinct_df = candidate_counts.union(unique_df.withColumn("copies", lit(1)))
    totals = distinct_df.agg(
        _count_rows_where(lit(True)).alias("row_count"),
        count("*").alias("distinct_rows"),
        array(
            *[_count_rows_where(_is_missing(*column)) for column in dtypes.items()]
        ).alias("missing"),
    )
    column_stats = totals.select(
        "*", posexplode("missing").alias("place", "missing_count")
    )
    return column_stats.select(
        lit(name).alias("dataset"),
        get(lit(df.columns), "place").alias("column_name"),
        (col("place") + 1).alias("column_position"),
        get(lit(list(dtypes.values())), "place").alias("data_type"),
        "missing_count",
        "row_count",
        lit(len(dtypes)).alias("column_count"),
        (col("row_count") - col("distinct_rows")).alias("duplicate_rows"),
    )


def _row_hash(dtypes: dict[str, str]) -> Column:
    """Hash each row, excluding maps and collated strings so that equal rows get the same hash."""
    hash_columns = [
        name for name, dtype in dtypes.items() if not re.search("map<|collate", dtype)
    ]
    return xxhash64(lit(0), *hash_columns)


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("copies"))), lit(0))


def _is_missing(name: str, data_type: str) -> Column:
    value = col(name)
    if data_type == "string":
        return value.isNull() | (value == "")
    if data_type in ("double", "float"):
        return value.isNull() | isnan(value)
    return value.isNull()
