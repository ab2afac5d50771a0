"""Ranking, top-k and head/tail operators. Sort keys must define a total order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_first,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from stormledger.operators.copies import COPIES
from stormledger.workspace import materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, partition_by: SortOrder = ()
) -> DataFrame:
    """Add a 1-based row number to a small summary table, such as one row per category or column.

    Each ``partition_by`` group is processed by a single task. For tables that grow with the data,
    use :func:`with_global_rank` instead.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(output_col, row_number().over(window))


def top_k(df: DataFrame, k: int, output_col: str, order_by: SortOrder) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. Tasks emit only their top k."""
    return with_row_number(df.orderBy(*order_by).limit(k), output_col, order_by)


def with_global_rank(df: DataFrame, output_col: str, order_by: SortOrder) -> DataFrame:
    """Add a 1-based global rank to a DataFrame of any size using a distributed sort.

    A row's rank is its position in its range partition plus the size of all earlier partitions.
    The sorted rows are materialized first, because Spark resamples range bounds on every run.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_rank = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_rank - col("last_serial")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def head_and_tail(
    weighted_df: DataFrame, num_rows: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Return the first and last ``num_rows`` rows of the expanded data, ascending with nulls last.

    ``edge`` is ``head`` or ``tail``, and ``row_no`` is the 1-based row number within each.
    """
    ascending = [asc_nulls_last(name) for name in sort_cols]
    descending = [desc_nulls_first(name) for name in sort_cols]
    explode_expr = explode(sequence(lit(1), least(COPIES, lit(num_rows))))

    def take_rows(label: str, order_by: SortOrder) -> DataFrame:
        candidates = (
            weighted_df.orderBy(*order_by)
            .limit(num_rows)
            .withColumn(COPIES, explode_expr)
            .drop(COPIES)
        )
        ranked_df = with_row_number(
            candidates.orderBy(*order_by).limit(num_rows), "row_no", ascending
        )
        return ranked_df.select(lit(label).alias("edge"), "row_no", *candidates.columns)

    return take_rows("head", ascending).unionByName(take_rows("tail", descending))
