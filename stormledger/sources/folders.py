"""Directory utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_overwrite_writer(df: DataFrame, mark_success: bool = True) -> DataFrameWriter:
    """Return a writer in overwrite mode.

    ``mark_success`` controls whether ``_SUCCESS`` is written, regardless of session configuration.
    """
    writer = df.write.mode("overwrite")
    return writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory of CSV files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return next(
        (name for name in names if not name.startswith(("_", "."))), ""
    ).endswith(".csv")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker. An interrupted job does not write one."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*")
    statuses = file_system.globStatus(pattern) or []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the committed output directories directly under ``path``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*/{SUCCESS_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def create(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique subdirectory of ``parent_dir``; only the subdirectory is deleted on exit."""
    temp_dir = f"{parent_dir.rstrip('/')}/stormledger-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir
