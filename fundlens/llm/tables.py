"""Input table and state directory helpers for the built-in corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from fundlens.runtime import new_scratch_path
from fundlens.sources import storage

STATE_DIR_SETTING = "spark.fundlens.llm.stateDir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def resolve_state_dir(spark: SparkSession, name: str) -> str:
    """Return a ledger or cache path under the state directory, or a new scratch path if unset."""
    state_dir = spark.conf.get(STATE_DIR_SETTING, None)
    return storage.join(state_dir, name) if state_dir else new_scratch_path(spark, name)
