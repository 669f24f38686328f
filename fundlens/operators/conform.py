"""Conform source columns to a declared schema by renaming, casting and selecting them."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, explode, lit, when

from fundlens.errors import LayoutError
from fundlens.functions import quoted_col
from fundlens.functions.dates import parse_date
from fundlens.functions.text import strip

# Each group lists the equivalent names for one column.
COLUMN_ALIASES = (
    ("amount", "amount_inr", "transaction_amount", "amt"),
    ("amfi_code", "amfi", "scheme_code"),
    ("date_key", "date"),
    ("risk_grade", "risk_category"),
    ("return_1y", "return_1yr_pct"),
    ("return_3y", "return_3yr_pct"),
    ("return_5y", "return_5yr_pct"),
    ("expense_ratio", "expense_ratio_pct"),
    ("aum_amount", "aum_crore"),
)


def build_alias_map(target_cols: Iterable[str]) -> dict[str, str]:
    """Map every known alias of each target column to the target name."""
    return {
        alias: target
        for target in target_cols
        for group in COLUMN_ALIASES
        if target in group
        for alias in group
    }


def rename_aliases(
    df: DataFrame,
    target_cols: Iterable[str],
    alias_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename columns and aliases to their target names, ignoring case and surrounding whitespace.

    ``alias_overrides`` replaces the default aliases of the targets it covers. Other columns keep
    their names. Raises ``LayoutError`` if two columns resolve to the same name.
    """
    target_cols = list(target_cols)
    overrides = {
        alias.strip().lower(): target
        for alias, target in (alias_overrides or {}).items()
    }
    defaults = build_alias_map(
        target for target in target_cols if target not in overrides.values()
    )
    rename_map = {name: name for name in target_cols} | defaults | overrides
    new_names = [rename_map.get(name.strip().lower(), name) for name in df.columns]
    duplicates = [name for name, count in Counter(new_names).items() if count > 1]
    if duplicates:
        raise LayoutError(
            f"More than one of the columns {df.columns} means {duplicates[0]}"
        )
    return df if new_names == df.columns else df.toDF(*new_names)


def cast_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast the columns named in ``schema``; values that cannot be cast become null."""
    casts = {
        name: _cast_value(quoted_col(name), source_type, schema[name])
        for name, source_type in df.dtypes
        if schema.get(name, source_type) != source_type
    }
    return df.withColumns(casts) if casts else df


def cast_failure_reason(df: DataFrame, schema: Mapping[str, str]) -> Column:
    """Return a reason naming the first column where :func:`cast_columns` nulls non-blank text."""
    failures = [
        when(
            (strip(quoted_col(name)) != "")
            & _cast_value(quoted_col(name), source_type, schema[name]).isNull(),
            f"unreadable_{name}",
        )
        for name, source_type in df.dtypes
        if source_type == "string" != schema.get(name, source_type)
    ]
    return coalesce(*failures, lit(None).cast("string"))


def project_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with nulls."""
    if df.dtypes == list(schema.items()):
        return df
    missing_cols = {
        name: lit(None).cast(schema[name]) for name in schema if name not in df.columns
    }
    return cast_columns(df, schema).withColumns(missing_cols).select(*schema)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Resolve column aliases, then apply :func:`project_to_schema`."""
    return project_to_schema(rename_aliases(df, schema), schema)


def add_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive derived column so it is evaluated once per row.

    When Spark pushes a filter down, it inlines the column's expression into every predicate that
    references it. Filters on a generator's output are not pushed down; other filters still are.
    """
    return df.withColumn(column, explode(array(column)))


def _cast_value(value: Column, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "date"):
        return parse_date(value)
    if source_type == "string" and target_type in ("int", "bigint"):
        # Many tools write integers as floats (119551.0) when the column has missing values.
        decimal_value = value.try_cast("decimal(38, 18)")
        integer_value = when(
            decimal_value % 1 == 0, decimal_value.try_cast(target_type)
        )
        return coalesce(value.try_cast(target_type), integer_value)
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        # Source timestamps are UTC; a plain cast would interpret them in the session time zone.
        value = concat(value.cast("string"), lit("Z"))
    return value.try_cast(target_type)
