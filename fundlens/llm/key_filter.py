"""Prefilter wide rows against a set of join keys to avoid shuffling rows that cannot match.

The keys are stored in a blocked Bloom filter of at most ``FILTER_WORDS`` 64-bit words, so it is
safe to broadcast regardless of the key count. Rows that pass the filter still go through an exact
join. Many millions of keys saturate the filter, which adds shuffle but never affects correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundlens.llm.texts import temp_column_name
from fundlens.operators.key_filter import split_by_filter

FILTER_WORDS = 1 << 18
# At this many keys, the false positive rate is about 50%.
FILTER_CAPACITY = 32 * FILTER_WORDS


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches on ``key`` and definite non-matches, including null keys."""
    return split_by_filter(df, keys, key, FILTER_WORDS)


def anti_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``keys``, preserving column order."""
    candidates, non_matches = split_by_bloom_filter(df, keys, key)
    right_key = temp_column_name()
    false_positives = candidates.join(
        keys.select(col(key).alias(right_key)), col(key) == col(right_key), "left_anti"
    )
    return non_matches.union(false_positives)
