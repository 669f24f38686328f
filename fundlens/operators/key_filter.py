"""Split rows by membership in a key set without shuffling them.

The keys are hashed into a blocked Bloom filter with a fixed number of 64-bit words, so it is safe
to broadcast for any number of keys. False positives are possible, so matches need an exact check.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BIT_CHOICES = (40, 46, 52)


def split_by_filter(
    df: DataFrame, keys_df: DataFrame, key: str, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows whose ``key`` may be in ``keys_df``, and rows where it is null or ruled out."""
    index_col, bits_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(filter_words))
    mask = _bloom_mask(key_hash)
    bloom_filter = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    may_match = col(key).isNotNull() & col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(index_col, bits_col), probed.filter(
        ~may_match
    ).drop(index_col, bits_col)


def _bloom_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_CHOICES
    ]
    bits = [call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
