"""Repartitioning helpers for steps that are compute-heavy relative to their input size.

Partition counts are explicit because AQE coalesces partitions by size in bytes, which does not
reflect the cost of expanding, parsing or explaining a row.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from stormledger.workspace import runs_locally


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_by_cores(df: DataFrame) -> DataFrame:
    """Repartition evenly into one partition per core."""
    return df.repartition(_default_parallelism(df))


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition into one partition per core, or more if each would exceed ``rows_per_task``."""
    return df.repartition(
        max(_default_parallelism(df), math.ceil(df.count() / rows_per_task))
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly across all cores, leaving headroom for scale-out on a cluster."""
    if runs_locally(df.sparkSession):
        return repartition_by_cores(df)
    return df.repartition(
        max(_default_parallelism(df), shuffle_partitions(df.sparkSession))
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that uses at most half the cores. Large scans are never shuffled."""
    return (
        repartition_by_cores(df)
        if 2 * df.rdd.getNumPartitions() <= _default_parallelism(df)
        else df
    )
