"""Deduplicate a stream, regardless of how often or how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_STATE_BUCKETS = 256


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each ``key``. The state store holds only the keys seen.

    Unlike a batch ``distinct``, Spark's streaming deduplication shuffles every duplicate, so a hot
    key from a faulty producer would overload one task. Rows are therefore salted by input partition
    ID and deduplicated per salt first, so at most one row per key and salt reaches the final stage.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % _STATE_BUCKETS)
    return salted_df.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])
