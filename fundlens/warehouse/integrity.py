"""Referential integrity checks for the star schema."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundlens.quality.violations import find_orphan_values
from fundlens.warehouse.schema import FACTS, TABLES, TableSpec


def find_orphans(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return foreign key values missing from their dimension, with the fact row count for each.

    ``read_table`` can be :meth:`Warehouse.read` or a function that returns rows not yet loaded.
    """
    tables = {spec.name: read_table(spec) for spec in TABLES}
    reports = [
        find_orphan_values(
            tables[fact.name], column, tables[dimension.name].select(*dimension.key)
        ).select(
            lit(fact.name).alias("fact_table"), lit(column).alias("fk_column"), "*"
        )
        for fact in FACTS
        for column, dimension in fact.foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, reports)
