"""Find duplicates in a large table by shuffling its keys instead of full rows.

Rows with a unique key need no comparison or shuffle. The input is scanned three times, so it must
be deterministic. Tens of millions of duplicate keys saturate the Bloom filter; more rows are then
compared, but the result is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from fundlens.functions import ColumnOrName
from fundlens.operators.key_filter import split_by_filter

FILTER_WORDS = 1 << 20

_KEY_HASH = "_key_hash"


def split_duplicate_candidates(
    df: DataFrame, *key: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and those with a unique key; nulls compare equal."""
    key_cols = [f"key_{i}" for i in range(len(key))]
    key_counts = df.select(*key).toDF(*key_cols).groupBy(*key_cols).count()
    duplicate_hashes = key_counts.filter(col("count") > 1).select(
        xxhash64(*key_cols).alias(_KEY_HASH)
    )
    hashed_df = df.withColumn(_KEY_HASH, xxhash64(*key))
    candidates_df, unique_df = split_by_filter(
        hashed_df, duplicate_hashes, _KEY_HASH, FILTER_WORDS
    )
    return candidates_df.drop(_KEY_HASH), unique_df.drop(_KEY_HASH)


def distinct_rows(df: DataFrame, *key: ColumnOrName) -> DataFrame:
    """Deduplicate rows like ``df.distinct()``, optimised for a mostly unique ``key``."""
    candidates_df, unique_df = split_duplicate_candidates(df, *key)
    return unique_df.union(candidates_df.distinct())
