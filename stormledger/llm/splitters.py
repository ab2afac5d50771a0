"""Range partitioning with split points chosen from a size-weighted sample of the keys.

Spark's range partitioner weights all rows equally, collects full keys to the driver and resamples
its bounds on every run. These split points are short, deterministic and balanced by byte size.
Range ``i`` covers the keys from split point ``i - 1`` (inclusive) to split point ``i`` (exclusive).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lpad,
    struct,
    try_element_at,
    when,
)

from stormledger.llm.columns import uniform_hash
from stormledger.llm.scratch import literal_array

RANGE_BYTES = 128 * 1024 * 1024
# Caps the sample size and split point count. Past this limit, ranges grow and sorts spill to disk.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 16


def sortable_bytes(value: Column) -> Column:
    """Encode a string or binary value as an order-preserving hex string; null sorts as empty."""
    return coalesce(F.hex(value.cast("binary")), lit(""))


def sortable_integer(value: Column) -> Column:
    """Encode an integer as an order-preserving hex string; null sorts first."""
    unsigned = value.cast("long").bitwiseXOR(lit(-(2**63)))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit(""))


def compound_key(*parts: Column) -> Column:
    """Concatenate sortable parts into a compound key that sorts by each part in turn."""
    return concat_ws(" ", *parts)


def successor(key: str) -> str:
    """Return a split point that sorts between ``key`` and the next compound key."""
    return f"{key}!"


def range_count(
    total_bytes: int, min_ranges: int, range_bytes: int = RANGE_BYTES
) -> int:
    """Return the target number of ranges, sized so that a single task can sort each one."""
    return min(MAX_RANGES, max(min_ranges, math.ceil(total_bytes / range_bytes)))


def sample_split_points(
    df: DataFrame, key: Column, weight: Column, hash_key: Column
) -> list[str]:
    """Return split points that divide ``df`` into ranges with a total ``weight`` of about 1 each.

    Rows are sampled by hashing ``hash_key``, with probability proportional to their weight, then
    reweighted by the inverse of that probability. About ``SAMPLES_PER_RANGE`` keys are collected
    per range, and ``key`` is evaluated only for sampled rows.
    """
    sampled_df = df.filter(uniform_hash(hash_key) < weight * SAMPLES_PER_RANGE)
    samples = sampled_df.select(
        key, greatest(weight, lit(1 / SAMPLES_PER_RANGE))
    ).collect()
    split_points, range_weight = set(), 0.0
    for sampled_key, sample_weight in sorted(samples):
        if range_weight + sample_weight > 1:
            split_points.add(sampled_key)
            range_weight = 0.0
        range_weight += sample_weight
    return sorted(split_points)


def find_range_index(key: Column, split_points: Sequence[str]) -> Column:
    """Return the number of split points less than or equal to ``key``, using binary search."""
    bounds = literal_array(split_points, "string")
    strides = [2**power for power in reversed(range(len(split_points).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        next_index = acc["passed"] + stride
        can_advance = try_element_at(bounds, next_index) <= acc["key"]
        return acc.withField(
            "passed", when(can_advance, next_index).otherwise(acc["passed"])
        )

    initial = struct(key.alias("key"), lit(0).alias("passed"))
    return aggregate(
        literal_array(strides, "int"), initial, advance, lambda acc: acc["passed"]
    )
