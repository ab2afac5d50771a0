"""Distributed running totals over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from stormledger.operators.partitions import shuffle_partitions

SLICES_PER_TASK = 4


def with_cumulative_offset(
    df: DataFrame,
    output_col: str,
    group_col: str,
    sort_key: Column,
    tiebreakers: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add the exclusive running total of ``size`` within each group as ``output_col``.

    Rows are ordered by ``sort_key``, then ``tiebreakers``. ``group_col`` must be non-null, and
    ``sort_key`` must be uniformly distributed over [0, 1). Each group is range-partitioned into
    slices of that interval, which are summed in parallel and then offset by the totals of the
    preceding slices. ``df`` is scanned twice.
    """
    num_slices = SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    sliced = df.withColumns({"_place": sort_key, "_size": size.cast("long")})
    sliced = sliced.withColumn("_slice", floor(col("_place") * num_slices))

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_size").over(running_window) - col("_size")

    slice_totals = sliced.groupBy(group_col, "_slice").agg(
        F.sum("_size").alias("_size")
    )
    slice_offsets = slice_totals.select(
        group_col,
        "_slice",
        sum_preceding(Window.partitionBy(group_col).orderBy("_slice")).alias("_shift"),
    )
    local_offset = sum_preceding(
        Window.partitionBy(group_col, "_slice").orderBy("_place", *tiebreakers)
    )
    with_offsets = sliced.join(slice_offsets, [group_col, "_slice"]).withColumn(
        output_col, col("_shift") + local_offset
    )
    return with_offsets.drop("_place", "_size", "_slice", "_shift")
