"""Join utilities for inputs with skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from stormledger.operators.partitions import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

MAX_IN_FILTER_KEYS = 1000

MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 4

_SALT_COLUMN = "_salt"


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to Parquet."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_to_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a stored table to the rows that could match ``batch_df``, using predicate pushdown.

    Uses an IN list of the batch's keys, or their min/max range if there are too many.
    """
    keys = [
        row[key] for row in batch_df.select(key).distinct().take(MAX_IN_FILTER_KEYS + 1)
    ]
    if len(keys) <= MAX_IN_FILTER_KEYS:
        return table_df.filter(col(key).isin(keys))
    return table_df.filter(
        col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())
    )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> list:
    """Return the ``key`` values, including null, with at least ``min_rows`` rows, in a single scan.

    Only the 1,000 most frequent are returned, so any hot key left out has under 0.1% of the rows.
    """
    key_counts = rows.groupBy(key).count().filter(col("count") >= min_rows)
    return [row[key] for row in key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], is_hot: Column, how: str
) -> DataFrame:
    """Join after salting hot keys in ``rows`` and replicating their matches once per salt.

    The salt is a hash of the row, so partitioning stays deterministic across task retries.
    """
    num_salts = when(
        is_hot, SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    rows = rows.withColumn(_SALT_COLUMN, pmod(F.hash(*rows.columns), num_salts))
    other = filter_not_null(other, *keys).withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return rows.join(other, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting hot keys in ``rows`` across all tasks.

    ``hot_keys`` are values of the first join key. Duplicates share a salt, so pre-aggregate them.
    """
    if not hot_keys:
        return rows.join(other, list(keys), how)
    is_hot = col(keys[0]).isin(list(hot_keys)) | isnull(keys[0])
    return _salted_join(rows, other, keys, is_hot, how)


def join_group_results(rows: DataFrame, results_df: DataFrame, key: str) -> DataFrame:
    """Join one result per group back onto ``rows``, salting every key."""
    return _salted_join(rows, results_df, [key], lit(True), "inner")


def skew_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that is eligible for AQE skew join optimization.

    Unlike :func:`salted_join`, this needs no prior scan for hot keys. Spark splits a skewed
    partition only if both inputs come directly from a shuffle, which is skipped for an input just
    grouped on the join key. Null-safe equality hashes the keys differently, forcing a shuffle on
    both sides. Null keys still never match, and a small input is still broadcast.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    other = filter_not_null(other, *keys).withColumnsRenamed(aliases)
    if how in ("inner", "semi"):
        rows = filter_not_null(rows, *keys)
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(other, join_condition, how).drop(*aliases.values())


def left_join_skewed(
    join_fn: Callable[..., DataFrame],
    rows: DataFrame,
    other: DataFrame,
    key: str,
    crowded: Sequence,
) -> DataFrame:
    """Compute ``join_fn(rows, other, how="left")`` when ``other`` is skewed on ``crowded`` keys.

    AQE can split right-side skew in an inner join but not in a left join. The hot keys are
    guaranteed to match, so they are inner-joined separately.
    """
    if not (hot_keys := [value for value in crowded if value is not None]):
        return join_fn(rows, other, how="left")
    is_hot = coalesce(col(key).isin(hot_keys), lit(False))
    hot_joined_df = join_fn(rows.filter(is_hot), other.filter(is_hot), how="inner")
    return join_fn(rows.filter(~is_hot), other.filter(~is_hot), how="left").unionByName(
        hot_joined_df
    )


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Eagerly evaluate an aggregate and add a broadcast hint if small; otherwise return it as is.

    The planner estimates an aggregate to be about as large as its input, so it would shuffle the
    large side of the join before AQE discovers that the other side has only a few dozen rows.
    The size is measured on an executor, and no values are collected if a limit is exceeded.
    """
    limited_df = df.limit(max_rows + 1).select(struct("*").alias("row"))
    total_bytes = "sum(octet_length(string(row))) OVER ()"
    within_limits = f"count(*) OVER () <= {max_rows} AND {total_bytes} <= {max_bytes}"
    rows = limited_df.select(when(expr(within_limits), col("row"))).toArrow().column(0)
    if rows.null_count:
        return df
    arrow_table = pa.table(rows.flatten(), df.columns)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
