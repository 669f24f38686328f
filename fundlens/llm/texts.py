"""Apply vectorized kernels to a text column in chunks of bounded byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundlens.runtime import set_defaults, register_module_by_value

register_module_by_value(__name__)

TextKernel = Callable[[list[str]], Iterable[tuple]]

# Approximate bytes of text per kernel call. A single text larger than this is not split.
CHUNK_BYTES = 1 << 20

_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}


def normalize_text(column: str = "text") -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, since both the JVM and Python buffer them."""
    set_defaults(spark, _BATCH_DEFAULTS)


def apply_text_kernel(
    df: DataFrame, schema_ddl: str, make_kernel: Callable[[], TextKernel]
) -> DataFrame:
    """Run a kernel on ``text`` and add or overwrite the columns declared in ``schema_ddl``.

    ``make_kernel`` runs once per task. The kernel maps a list of texts to one tuple per text. Only
    the text is serialized to Python; all other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for texts in _iter_chunks(batch):
                yield pa.array(list(kernel(texts)), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for filters on its output.
    kernel_udf = arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = temp_column_name()
    return (
        df.withColumn(struct_col, kernel_udf(normalize_text()))
        .withColumns({name: col(struct_col)[name] for name in schema.names})
        .drop(struct_col)
    )


def _iter_chunks(batch: pa.Array) -> Iterator[list[str]]:
    chunk_ids = np.cumsum(pc.binary_length(batch).to_numpy()) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch[start:end].to_pylist()
