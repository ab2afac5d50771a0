"""Weighted rows: deduplicated rows with their occurrence count in a ``copies`` column.

Most declarations of a disaster are duplicates. Pre-aggregating them before the first shuffle
reduces downstream data volume and collapses even the largest set of duplicates into one row. All
statistics in this package accept weighted rows and give the same result as on the expanded data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stormledger.operators.joins import skew_safe_join
from stormledger.operators.partitions import repartition_evenly

COPIES = "copies"
BLOCK = "block"

# A block size of sqrt(copies) keeps both the block ID array and the per-block arrays small.
_BALANCED_BLOCK_SIZE = f"greatest(100, ceil(sqrt({COPIES})))"


def count_copies(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by ``columns`` into weighted rows, summing ``copies`` if it is already present."""
    copies = F.sum(COPIES) if COPIES in rows.columns else count("*")
    return rows.groupBy(*columns).agg(copies.alias(COPIES))


def join_counted(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join two weighted DataFrames, multiplying the weights of matching rows."""
    joined_df = skew_safe_join(
        left, right.withColumnRenamed(COPIES, "_partners"), [key], how
    )
    copies = expr(f"{COPIES} * coalesce(_partners, 1)")
    return joined_df.withColumn(COPIES, copies).drop("_partners")


def weighted_count(where: str = "true") -> Column:
    """Return an aggregate that sums ``copies``, optionally filtered by the predicate ``where``."""
    return expr(f"coalesce(sum({COPIES}) FILTER (WHERE {where}), 0)")


def weighted_mean(value: str) -> Column:
    """Return an aggregate for the mean of the non-null values, weighted by ``copies``."""
    total_weight = f"sum({COPIES}) FILTER (WHERE isnotnull({value}))"
    return expr(f"try_divide(sum(double({value}) * {COPIES}), {total_weight})")


def split_into_blocks(
    weighted_df: DataFrame, max_copies: int | None = None
) -> DataFrame:
    """Split each high-frequency row into several rows with fewer copies, indexed by ``block``."""
    limit = max_copies or _BALANCED_BLOCK_SIZE
    block_ids = expr(f"explode(sequence(0, ({COPIES} - 1) DIV {limit}))")
    block_size = expr(f"least({COPIES} - {BLOCK} * {limit}, {limit})")
    return weighted_df.withColumn(BLOCK, block_ids).withColumn(COPIES, block_size)


def repartition_copies(weighted_df: DataFrame) -> DataFrame:
    """Repartition weighted rows evenly, splitting high-frequency rows across partitions."""
    return repartition_evenly(split_into_blocks(weighted_df))


def explode_copies(blocks: DataFrame) -> DataFrame:
    """Explode the output of :func:`repartition_copies` into one row per copy, without a shuffle."""
    explode_expr = expr(f"explode(array_repeat(true, int({COPIES})))")
    return blocks.withColumn(COPIES, explode_expr).drop(COPIES, BLOCK)


def expand_copies(weighted_df: DataFrame) -> DataFrame:
    """Expand weighted rows into one row per copy, in balanced partitions."""
    return explode_copies(repartition_copies(weighted_df))
