"""File system helpers for any storage that Spark supports (HDFS, object stores, local disk)."""

from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones; empty if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = [entry.getPath().getName() for entry in file_system.listStatus(path)]
    return sorted(name for name in names if not name.startswith((".", "_")))


def is_same_location(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths, each relative or a full URI, resolve to the same location."""
    resolved = [_resolve_hadoop_path(spark, location) for location in (one, other)]
    return (
        len(
            {
                file_system.makeQualified(path).toString()
                for file_system, path in resolved
            }
        )
        == 1
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at this path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_file_size(spark: SparkSession, file: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, path = _resolve_hadoop_path(spark, unquote(file))
    return file_system.getFileStatus(path).getLen()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Its name holds the data, so it cannot be partially written."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a temporary folder that this application just created for deletion on exit."""
    file_system, path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
