"""Deterministic, size-limited stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

MAX_CLASSES = 1000
_HASH_RANGE = 1 << 53


def sample_balanced_classes(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, roughly balanced across non-null labels.

    Classes smaller than their quota are included in full. Rows are selected by a hash of
    ``key_col``, so the sample does not depend on row order or partitioning.
    """
    labelled = df.filter(col(label_col).isNotNull())
    class_counts = labelled.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values; is it really a label?"
        )
    if not class_counts:
        return labelled
    rates = map_from_arrays(
        lit([name for name, _ in class_counts]),
        lit([max_rows / len(class_counts) / size for _, size in class_counts]),
    )
    score = (
        pmod(xxhash64(key_col), lit(_HASH_RANGE)) / _HASH_RANGE / rates[col(label_col)]
    )
    return (
        labelled.filter(score < 1).distinct().orderBy(score, label_col).limit(max_rows)
    )
