"""Build the small summary DataFrames that jobs return."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def summary(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a job summary DataFrame, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
