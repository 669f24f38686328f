"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead builds a histogram to find the bin containing each quantile, then refines that bin until
it is small enough to sort. Rows outside those bins are never sorted.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log,
    signum,
    when,
    width_bucket,
)

from fundlens.functions import ColumnOrName, as_column
from fundlens.runtime import materialize

MAX_SORTED_ROWS = 2_000_000

# Initial bins are log-spaced from a magnitude of 1e-12, each about 1.6% wider than the last.
_BINS_PER_LOG_UNIT = 64
_MIN_MAGNITUDE = 1e-12
_REFINEMENT_BINS = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``fractions``.

    ``weight`` is an optional frequency weight column. Null keys and values are ignored. ``df`` is
    scanned at least twice and should be materialized.
    """
    values = df.dropna(subset=[*keys, value_col]).select(
        *keys,
        col(value_col).alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )

    def get_values_in_bins(bins: DataFrame) -> DataFrame:
        in_bin = col("value").between(col("low"), col("high"))
        return values.join(bins.drop("size"), list(keys)).filter(in_bin)

    unbinned = values.withColumns({"below": lit(0), "total": lit(None).cast("bigint")})
    bins = _filter_quantile_bins(
        _refine_bins(unbinned, keys, _bin_by_magnitude()), fractions.values()
    )
    needs_refinement = (col("size") > max_sorted_rows) & (col("low") < col("high"))
    while not bins.filter(needs_refinement).isEmpty():
        bin_expr = width_bucket("value", "low", "high", _REFINEMENT_BINS)
        bins = _filter_quantile_bins(
            _refine_bins(get_values_in_bins(bins), keys, bin_expr), fractions.values()
        )

    single_value_bins = _refine_bins(get_values_in_bins(bins), keys, col("value"))
    return single_value_bins.groupBy(*keys).agg(
        *[quantile("low", fraction).alias(name) for name, fraction in fractions.items()]
    )


def quantile(value_col: ColumnOrName, fraction: float) -> Column:
    """Return an aggregate expression for the interpolated quantile of pre-ranked rows.

    Requires the columns ``below`` (count of smaller values) and ``total`` (count of all values).
    """
    position = _quantile_position(fraction)
    lower = F.max(when(is_at_most_quantile(fraction), as_column(value_col)))
    upper = F.max(when(col("below") <= ceil(position), as_column(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def is_at_most_quantile(fraction: float) -> Column:
    """Test whether a row's value is at most :func:`quantile`, by rank to avoid rounding error."""
    return col("below") <= _quantile_position(fraction)


def _quantile_position(fraction: float) -> Column:
    return (col("total") - 1) * fraction


def _bin_by_magnitude() -> Column:
    log_magnitude = log(F.abs("value") + _MIN_MAGNITUDE) - math.log(_MIN_MAGNITUDE)
    return signum("value") * floor(1 + log_magnitude * _BINS_PER_LOG_UNIT)


def _refine_bins(values: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    """Split each bin into sub-bins by ``bin_expr``, which must be non-decreasing in the value.

    Input rows carry ``below``, the count of values before their bin. Each sub-bin gets its own
    ``below``, ``size``, ``low`` and ``high``. The first pass also computes ``total``.
    """
    parent_window = Window.partitionBy(*keys, "below")
    sub_bins = values.groupBy(*keys, "below", "total", bin_expr.alias("band")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sub_bins.withColumns(
        {
            "below": col("below")
            + F.sum("size").over(parent_window.orderBy("band"))
            - col("size"),
            "total": coalesce("total", F.sum("size").over(parent_window)),
        }
    ).drop("band")


def _filter_quantile_bins(bins: DataFrame, fractions: Collection[float]) -> DataFrame:
    """Keep the bins that contain either interpolation endpoint of any requested quantile."""
    start = col("below")
    end = col("below") + col("size")
    conditions = [
        (start <= ceil(pos)) & (pos < end) for pos in map(_quantile_position, fractions)
    ]
    return materialize(bins.filter(reduce(or_, conditions)))
