"""Lookup of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundlens.queries import (
    exploration,
    investors,
    performance,
    portfolios,
    positions,
    preparation,
    reports,
    risk,
    warehouse,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    warehouse,
    reports,
    performance,
    risk,
    portfolios,
    investors,
    positions,
    exploration,
    workflows,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(spark: SparkSession, query: str, raw_dir: str) -> DataFrame:
    """Run the named built-in query against a raw data directory."""
    return all_queries()[query](spark, raw_dir)
