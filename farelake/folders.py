"""File and directory utilities for any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# `is_complete` relies on the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finished writing the table at `path`, based on its _SUCCESS marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create(spark: SparkSession, path: str) -> None:
    """Create a directory if it is missing, so that it can be read as an empty table."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_input_size_bytes(df: DataFrame, max_bytes: int) -> int | None:
    """Return the total size of the input files of `df`, or None once it exceeds `max_bytes`."""
    total_bytes = 0
    # PySpark's `inputFiles` would eagerly fetch every file name of a large table from the JVM.
    for uri in df._jdf.inputFiles():
        fs, hadoop_path = get_filesystem_and_path(df.sparkSession, unquote(uri))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return None
    return total_bytes


def rename_dir(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system."""
    fs, source_path = get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = get_filesystem_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    rename_dir(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
