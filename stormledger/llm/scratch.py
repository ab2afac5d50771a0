"""Helpers for materialising intermediate tables on shared storage and building literal tables."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from stormledger.workspace import scratch_path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a table that survives executor loss and is deleted when Spark exits."""
    return write_table(df, scratch_path(df.sparkSession, label))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a qualified URI so Python tasks use the same file system as Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


class IntermediateTables:
    """Storage for the intermediate tables of a single operator run."""

    def __init__(self, folder: str):
        self._folder = folder
        self._count = 0

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` and truncate its lineage."""
        self._count += 1
        return write_table(df, f"{self._folder}/{self._count:03d}-{label}")


@contextmanager
def temporary_steps(spark: SparkSession, label: str) -> Iterator[IntermediateTables]:
    """Yield a scratch table store that is deleted on exit; do not read its tables afterwards."""
    folder = scratch_path(spark, label)
    try:
        yield IntermediateTables(folder)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal records without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(records, f"struct<{schema}>"))
    )
