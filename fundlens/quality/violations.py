"""Data quality checks for domain violations, duplicate keys and orphaned foreign keys."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from fundlens.functions.text import normalise_keyword, strip
from fundlens.functions.vocabulary import KYC_NAMES, TYPE_NAMES
from fundlens.operators.ranking import top_per_group

# Raw transaction values that are recognised without a synonym mapping or a default.
TRANSACTION_VOCABULARIES = {
    "transaction_type": tuple(TYPE_NAMES),
    "kyc_status": tuple(KYC_NAMES),
}


def find_unknown_values(
    df: DataFrame,
    key_column: str,
    vocabularies: Mapping[str, Collection[str]],
    max_samples: int = 10,
) -> DataFrame:
    """Return the trimmed values that are not in their column's vocabulary, ignoring case.

    Nulls count as unknown. ``row_count`` is the number of distinct keys with the value, and
    ``sample_ids`` lists the lowest of those keys, up to ``max_samples``.
    """
    checks = [
        struct(
            lit(column).alias("column_name"),
            strip(column).alias("bad_value"),
            coalesce(normalise_keyword(column).isin(*allowed_values), lit(False)).alias(
                "known"
            ),
        )
        for column, allowed_values in vocabularies.items()
    ]
    group_columns = ["column_name", "bad_value"]
    violations = (
        df.select(key_column, inline(array(*checks)))
        .filter(~col("known"))
        .drop("known")
        .distinct()
    )
    counts = violations.groupBy(*group_columns).agg(count("*").alias("row_count"))
    samples = top_per_group(
        violations, group_columns, [key_column], max_samples, "rank"
    )
    return (
        counts.unionByName(samples, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.max("row_count").alias("row_count"),
            sort_array(collect_list(key_column)).alias("sample_ids"),
        )
    )


def count_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Count the occurrences of each value in the given string columns, without normalising."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct row ``versions``.

    Keys with a null component are ignored. One version means harmless exact duplicates; more
    than one means conflicting rows.
    """
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )


def find_orphan_values(
    facts: DataFrame, column: str, dimension_keys: DataFrame
) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``dimension_keys``, cast to string.

    ``dimension_keys`` must have a single column. Facts are pre-aggregated by value, so the
    anti-join only processes distinct values.
    """
    key_counts = facts.filter(col(column).isNotNull()).groupBy(column).count()
    return key_counts.join(dimension_keys.toDF(column), column, "left_anti").select(
        col(column).cast("string").alias("missing_value"),
        col("count").alias("row_count"),
    )
