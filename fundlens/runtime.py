"""Utilities for Spark session setup, intermediate results and concurrent actions."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundlens.errors import ConfigurationError
from fundlens.sources import storage

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many short queries in one session; these three settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}
_SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Without this, cached DataFrames keep all shuffle partitions and write one small file for each.
_CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Rows take at least 10x as much space in a hash table as they do in a file or a shuffle.
SCAN_BYTES_PER_TASK = 16 << 20
SHUFFLE_BYTES_PER_TASK = 8 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from the launcher or ``settings``.

    In local mode, shuffles default to one partition per core instead of a cluster's hundreds.
    """
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("fundlens").config(map=options).getOrCreate()
    set_defaults(spark, _SESSION_DEFAULTS)
    enable_skew_join_optimization(spark)
    if _is_local_mode(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        local_defaults = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        }
        set_defaults(spark, local_defaults)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply default config values without overriding any that are already set."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Enable AQE skew join optimisation by default, even when it adds a downstream shuffle."""
    set_defaults(spark, _SKEW_DEFAULTS)


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value within the block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit partition sizes within the block, so the task count scales with the size of ``inputs``.

    Intended for high-cardinality aggregations with nearly as many groups as rows, where each task
    holds its entire input in memory. Settings that already give smaller partitions are preserved.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    settings = {
        name: min(limit, _parse_byte_size(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    input_bytes = sum(
        storage.get_file_size(spark, file) for df in inputs for file in df.inputFiles()
    )
    partitions_setting = "spark.sql.shuffle.partitions"
    settings[partitions_setting] = max(
        int(spark.conf.get(partitions_setting)), input_bytes // SHUFFLE_BYTES_PER_TASK
    )
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporary_setting(spark, name, str(value)))
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return storage.join(
        get_shared_folder(spark), f"fundlens-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics, so the result is broadcast only if it is actually small. The files are deleted
    when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path, "errorifexists", list(partition_by) or None)
    storage.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block and unpersist on exit. Lost partitions are recomputed."""
    set_defaults(rows.sparkSession, _CACHE_DEFAULTS)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by exactly these keys into the configured number of shuffle partitions.

    Use before compute-heavy steps, where Spark would otherwise reuse an existing coarser
    partitioning or coalesce small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
