"""Findings: one-sentence summaries of published datasets.

A finding reduces its dataset to one row: a ``subject``, a headline ``value`` and a human-readable
``statement`` describing both.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    format_string,
    regexp_replace,
    trim,
    try_divide,
)

from fundlens.functions import ColumnOrName, as_column


class Finding(NamedTuple):
    """Definition of a finding: its topic, source dataset, unit and compute function."""

    topic: str
    dataset: str
    unit: str
    compute: Callable[[DataFrame], DataFrame]

    def evaluate(self, df: DataFrame) -> tuple[str | None, float | None, str]:
        """Compute the finding from ``df`` and return its subject, value and statement."""
        row = self.compute(df).dropna(subset=["subject", "value"]).first()
        return (
            tuple(row) if row else (None, None, "The data holds nothing on this topic.")
        )


def get_top_rows(
    df: DataFrame, metric_col: str, label_col: str, top_k: int = 1
) -> DataFrame:
    """Return the ``top_k`` rows by ``metric_col``, each with its ``percent`` of the total."""
    top_rows = df.orderBy(desc_nulls_last(metric_col), label_col).limit(top_k)
    return top_rows.withColumn("percent", percent_of_total(df, metric_col))


def percent_of_total(df: DataFrame, metric_col: str) -> Column:
    """Return ``metric_col`` as a percentage of its sum over ``df``."""
    return 100 * try_divide(metric_col, df.agg(F.sum(metric_col)).scalar())


def format_finding(
    df: DataFrame,
    subject: ColumnOrName,
    value: ColumnOrName,
    template: str,
    format_args: list[ColumnOrName],
) -> DataFrame:
    """Build a finding's output row, formatting printf-style ``template`` with ``format_args``."""
    statement = regexp_replace(format_string(template, *format_args), r"\s+", " ")
    return df.select(
        as_column(subject).alias("subject"),
        as_column(value).cast("double").alias("value"),
        trim(statement).alias("statement"),
    )
