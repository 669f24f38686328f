"""Checks for primary key, not-null and allowed-value constraints, which Parquet cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from fundlens.errors import ConstraintError
from fundlens.sources.folders import OutputFolder
from fundlens.warehouse.schema import TableSpec

MAX_ROWS_SHOWN = 10
MAX_VALUES_SHOWN = 50

# Optional flag for data already aggregated by key, marking keys that may still be duplicated.
# Only flagged keys are shuffled for the uniqueness check.
DUPLICATE_CANDIDATE_COLUMN = "_key_in_doubt"


def is_allowed(spec: TableSpec, column: str) -> Column:
    """Return whether a column holds one of its allowed values; false for null."""
    return coalesce(col(column).isin(*spec.domains[column]), lit(False))


def validate(df: DataFrame, spec: TableSpec) -> int:
    """Validate a table's constraints in one pass and return the row count.

    A violation raises :class:`ConstraintError` with sample invalid rows and the most frequent
    values of the restricted columns. If a value list is truncated, the message gives the path of
    the full list.
    """
    violation_conditions = {
        f"{name} is null": col(name).isNull() for name in (*spec.key, *spec.required)
    }
    for name, values in spec.domains.items():
        violation_conditions[f"{name} is not one of {', '.join(values)}"] = ~is_allowed(
            spec, name
        )
    is_candidate = (
        col(DUPLICATE_CANDIDATE_COLUMN)
        if DUPLICATE_CANDIDATE_COLUMN in df.columns
        else lit(True)
    )
    key_to_check = when(is_candidate, struct(*spec.key))
    row_count, candidate_count, distinct_key_count, *violation_counts = df.agg(
        F.count("*"),
        count_if(is_candidate),
        count_distinct(*[key_to_check[name] for name in spec.key]),
        *map(count_if, violation_conditions.values()),
    ).first()
    if distinct_key_count == candidate_count and not any(violation_counts):
        return row_count

    df = df.drop(DUPLICATE_CANDIDATE_COLUMN)
    violations = {
        rule: df.filter(condition)
        for (rule, condition), count in zip(
            violation_conditions.items(), violation_counts
        )
        if count
    }
    duplicate_keys = df.groupBy(*spec.key).count().filter(col("count") > 1)
    violations[f"{', '.join(spec.key)} repeats"] = df.join(
        duplicate_keys, list(spec.key), "left_semi"
    )
    raise ConstraintError(_describe_violations(df, spec, violations))


def _describe_violations(
    df: DataFrame, spec: TableSpec, violations: dict[str, DataFrame]
) -> str:
    lines = [f"Rows for {spec.name} were refused."]
    for rule, invalid_df in violations.items():
        if examples := invalid_df.take(MAX_ROWS_SHOWN):
            lines += [f"{rule}:", *[f"  {row.asDict()}" for row in examples]]
    for name in spec.domains:
        value_counts = df.groupBy(name).count().orderBy(desc("count"), name)
        lines.append(
            f"Values seen in {name}: {[row[name] for row in value_counts.take(MAX_VALUES_SHOWN)]}"
        )
        if (distinct_count := value_counts.count()) > MAX_VALUES_SHOWN:
            folder = OutputFolder.scratch(df.sparkSession)
            folder.write_parquet(name, value_counts)
            lines.append(
                f"  These are the most frequent; all {distinct_count} are in {folder.path}"
            )
    return "\n".join(lines)
