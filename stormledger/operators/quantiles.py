"""Distributed exact quantiles and ranks that never load a large group into a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module
pre-aggregates duplicates, then buckets the distinct values into narrow, ordered log-scale *bands*,
each with a relative width of about 0.1%. A cumulative sum of band sizes gives each band's offset
in the sort order, so bands are sorted independently. A quantile requires sorting only the one or
two bands that contain its position.

A band with more than ``MAX_BAND_VALUES`` distinct values is split into that many sub-bands. A band
spans at most 2^43 doubles, so no sub-band can exceed the limit, however skewed the values are.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
)

from stormledger.operators.copies import COPIES, count_copies
from stormledger.operators.joins import (
    MAX_HOT_KEYS,
    broadcast_if_small,
    find_hot_keys,
    filter_not_null,
    skew_safe_join,
)
from stormledger.workspace import create_local_dataframe

BANDS_PER_E_FOLD = 1024
MAX_BAND_VALUES = 2**22
MAX_ROWS_SORTED_IN_MEMORY = 100_000

# Shifts the logarithm of the smallest positive double, about -744.4, above zero.
_LOG_SHIFT = 746
# Coarse enough for effective map-side aggregation before the shuffle.
_WIDE_BANDS_PER_E_FOLD = 32


def _log_band(value: str, bands_per_e_fold: int = BANDS_PER_E_FOLD) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in ``value``."""
    magnitude = f"floor((ln(abs({value})) + {_LOG_SHIFT}) * {bands_per_e_fold})"
    return expr(f"coalesce(int(signum({value})) * {magnitude}, 0)")


def _sorted_positions(
    rows: DataFrame, keys: Sequence[str], value: str, wanted: str = "true"
) -> DataFrame:
    """Return each group's distinct values with their ``[start, stop)`` range in the sort order.

    ``n`` is the group size. ``wanted`` is a SQL predicate on ``start``, ``stop`` and ``n`` that
    selects the bands to sort.
    """
    value_counts = count_copies(filter_not_null(rows, *keys, value), *keys, value)
    value_counts = value_counts.withColumn("band", _log_band(value))
    band_keys = [*keys, "band"]

    group_partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bands = (
        value_counts.groupBy(band_keys)
        .agg(
            expr(f"sum({COPIES}) AS size"),
            expr(f"min({value}) AS least"),
            expr(
                f"if(count(*) > {MAX_BAND_VALUES}, max({value}) - min({value}), NULL) AS width"
            ),
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({group_partition} ORDER BY least) AS stop",
            f"sum(size) OVER ({group_partition}) AS n",
        )
        .withColumn("start", expr("stop - size"))
        .filter(wanted)
    )

    sub_band = expr(
        f"coalesce(floor(({value} - least) / width * {MAX_BAND_VALUES}), -1)"
    )
    banded_df = skew_safe_join(value_counts, bands, band_keys).withColumn(
        "part", sub_band
    )
    band_partition = f"PARTITION BY {', '.join(band_keys)}"
    offsets = (
        count_copies(banded_df.filter("part >= 0"), *band_keys, "part")
        .withColumn(
            "shift",
            expr(f"sum({COPIES}) OVER ({band_partition} ORDER BY part) - {COPIES}"),
        )
        .drop(COPIES)
    )
    running_count = f"sum({COPIES}) OVER ({band_partition}, part ORDER BY {value})"
    return (
        banded_df.join(offsets, [*band_keys, "part"], "left")
        .withColumn("stop", expr(f"start + coalesce(shift, 0) + {running_count}"))
        .selectExpr(*keys, value, f"stop - {COPIES} AS start", "stop", "n")
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and one named quantile column per probability p.

    A quantile is the value at sorted position p(n-1), linearly interpolated. ``rows`` may be
    weighted. Null keys and values are excluded. Without keys the result is always one row.
    """
    position_predicates, quantiles = [], []
    for name, probability in probabilities.items():
        position = f"double({probability}) * (n - 1)"
        predicates = [
            f"{round_fn}({position}) BETWEEN start AND stop - 1"
            for round_fn in ("floor", "ceil")
        ]
        lower, upper = (
            f"max({value}) FILTER (WHERE {predicate})" for predicate in predicates
        )
        quantiles.append(
            expr(f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {name}")
        )
        position_predicates += predicates
    positions = _sorted_positions(
        rows, keys, value, wanted=" OR ".join(position_predicates)
    )
    return positions.groupBy(*keys).agg(expr("coalesce(max(n), 0) AS n"), *quantiles)


def low_cardinality_medians(
    weighted_df: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Return each group's value count ``n`` and exact median while shuffling little data.

    A first pass builds a coarse histogram and collects one range per group that contains its
    middle values. Clamping all other values to that range preserves the median and turns them
    into duplicates, which are aggregated before the shuffle.
    """
    weighted_df = filter_not_null(weighted_df, key, value)
    median_bounds = (
        weighted_df.groupBy(key, _log_band(value, _WIDE_BANDS_PER_E_FOLD).alias("band"))
        .agg(
            F.sum(COPIES).alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("stop", expr(f"sum(size) OVER (PARTITION BY {key} ORDER BY band)"))
        .withColumn("n", expr(f"sum(size) OVER (PARTITION BY {key})"))
        .filter("(n - 1) DIV 2 < stop AND stop - size <= n DIV 2")
        .groupBy(key)
        .agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
    )
    local_bounds = create_local_dataframe(
        weighted_df.sparkSession, median_bounds.collect(), median_bounds.schema
    )
    clamped_value = greatest("_low", least("_high", value)).alias(value)
    clamped_df = weighted_df.join(broadcast(local_bounds), key).select(
        key, clamped_value, COPIES
    )
    return exact_quantiles(clamped_df, [key], value, {output_col: 0.5})


def centred_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return each group's distinct values with mean-centred ranks, using average ranks for ties."""
    positions = _sorted_positions(rows, keys, value)
    return positions.selectExpr(*keys, value, f"(start + stop - n) / 2 AS {output_col}")


def _flag_large_groups(rows: DataFrame, key: str, max_rows: int) -> DataFrame | None:
    """Flag groups larger than ``max_rows`` with ``is_huge``, or return None if there are none."""
    hot_keys = find_hot_keys(rows, key, min_rows=max_rows + 1)
    if not hot_keys:
        return None
    if len(hot_keys) < MAX_HOT_KEYS:
        # The key list was not truncated, and an IN filter on it is pushed down to the scan.
        return rows.withColumn("is_huge", col(key).isin(hot_keys))
    group_sizes = rows.groupBy(key).agg(count("*").alias("huge_size"))
    large_groups = broadcast_if_small(group_sizes.filter(col("huge_size") > max_rows))
    return skew_safe_join(rows, large_groups, [key], "left").withColumn(
        "is_huge", isnotnull("huge_size")
    )


def aggregate_with_median(
    rows: DataFrame,
    key: str,
    value: str,
    aggregates: Sequence[Column],
    max_rows_in_memory: int = MAX_ROWS_SORTED_IN_MEMORY,
) -> DataFrame:
    """Group by a non-null ``key``, adding the exact ``median`` of ``value`` to ``aggregates``.

    Designed for skewed data with many small groups and a few very large ones. A scan of the key
    column identifies the large groups, which use :func:`exact_quantiles`. All others are sorted
    in the same aggregation that computes ``aggregates``.
    """

    def sort_and_aggregate(df: DataFrame, value_expr: str) -> DataFrame:
        sorted_values = expr(f"sort_array(collect_list({value_expr})) AS ordered")
        median_expr = "(get(ordered, (size(ordered) - 1) >> 1) + get(ordered, size(ordered) >> 1)) / 2"
        aggregated_df = df.groupBy(key).agg(*aggregates, sorted_values)
        return aggregated_df.withColumn("median", expr(median_expr)).drop("ordered")

    rows = filter_not_null(rows, key)
    flagged_df = _flag_large_groups(rows, key, max_rows_in_memory)
    if flagged_df is None:
        return sort_and_aggregate(rows, value)
    large_group_medians = exact_quantiles(
        flagged_df.filter("is_huge"), [key], value, {"huge_median": 0.5}
    )
    return (
        sort_and_aggregate(flagged_df, f"CASE WHEN NOT is_huge THEN {value} END")
        .join(large_group_medians, key, "left")
        .withColumn("median", coalesce("huge_median", "median"))
        .drop("huge_median", "n")
    )
