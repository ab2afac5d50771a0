"""Range-partition documents into shards of nearly equal byte size using sampled split points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, octet_length, row_number
from pyspark.sql.types import IntegralType

from stormledger.llm import columns, splitters
from stormledger.llm.scratch import literal_array, temporary_steps
from stormledger.operators.partitions import shuffle_partitions

RECORD_OVERHEAD_BYTES = 8
RANGES_PER_SHARD = 16


@dataclass(frozen=True)
class KeyRange:
    """Statistics for the keys between two split points. ``start`` is the cumulative byte offset."""

    start: int
    size: int
    records: int
    last_key: str | None
    divisible: bool

    def part(self, num_parts: int, total_bytes: int) -> int:
        """Return which of ``num_parts`` equal-sized partitions contains this range's midpoint."""
        return min(
            num_parts - 1, (2 * self.start + self.size) * num_parts // (2 * total_bytes)
        )

    def straddles(self, num_parts: int, total: int) -> bool:
        """Return whether this range's first and last bytes fall in different partitions."""
        return (
            self.start * num_parts // total
            < (self.start + self.size - 1) * num_parts // total
        )


def record_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus 8 bytes for the id."""
    return octet_length(columns.text()).cast("long") + RECORD_OVERHEAD_BYTES


def _measure_ranges(keys: DataFrame, bounds: Sequence[str]) -> list[KeyRange]:
    """Compute exact range statistics in a single aggregation, collecting one row per range."""
    stats = keys.groupBy(splitters.find_range_index(col("key"), bounds)).agg(
        F.sum("size"), count("*"), F.max("key"), F.min("key") < F.max("key")
    )
    stats_by_range = {index: values for index, *values in stats.collect()}
    ranges, offset = [], 0
    for index in range(len(bounds) + 1):
        ranges.append(KeyRange(offset, *stats_by_range.get(index, (0, 0, None, False))))
        offset += ranges[-1].size
    return ranges


def _plan_ranges(
    keys: DataFrame, total: int, num_shards: int, tolerance: float, range_bytes: int
) -> tuple[list[str], list[KeyRange]]:
    """Return split points and their ranges, such that only single-key ranges can be oversized.

    A range is oversized above twice the target size or, if it crosses a shard boundary, above
    ``tolerance`` times the mean shard size. These are resampled at a higher rate until none remain.
    """
    key, size = col("key"), col("size")
    target_size = total / splitters.range_count(
        total, num_shards * RANGES_PER_SHARD, range_bytes
    )
    edge_limit = min(2 * target_size, tolerance * total / num_shards)
    bounds = splitters.sample_split_points(keys, key, size / target_size, key)
    while True:
        ranges = _measure_ranges(keys, bounds)
        limits = [
            edge_limit if r.straddles(num_shards, total) else 2 * target_size
            for r in ranges
        ]
        refined_sizes = [
            limit / 3 if r.divisible and r.size > limit else None
            for r, limit in zip(ranges, limits)
        ]
        if not any(refined_sizes):
            return bounds, ranges
        new_target = literal_array(refined_sizes, "double")[
            splitters.find_range_index(key, bounds)
        ]
        new_bounds = splitters.sample_split_points(keys, key, size / new_target, key)
        # Splitting at the last key ensures progress; splitting after a key isolates a huge record.
        new_bounds += [
            r.last_key for r, oversized in zip(ranges, refined_sizes) if oversized
        ]
        bounds = sorted({*bounds, *new_bounds, *map(splitters.successor, new_bounds)})


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    size: Column | None = None,
    tolerance: float = 0.005,
    range_bytes: int = splitters.RANGE_BYTES,
) -> DataFrame:
    """Add a ``shard`` id and a consecutive ``slot`` within that shard, both zero-based.

    Shards and slots are ordered by ``key`` (integer, string or binary; nulls first), then by
    ``doc_id``, so rows with equal keys are adjacent and split only at shard boundaries. Each shard
    is within ``tolerance`` of the mean size or within one record, whichever is larger. Multiple
    tasks assign each shard's slots. With fewer records than shards, some shards are empty.

    ``size`` defaults to :func:`record_size` and is clamped to at least 1. Duplicate rows get the
    same shard and consecutive slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key = col(key) if isinstance(key, str) else key
    is_integer = isinstance(docs.select(key).schema[0].dataType, IntegralType)
    sort_key = (
        splitters.sortable_integer(key) if is_integer else splitters.sortable_bytes(key)
    )
    keyed = docs.select(
        columns.row_struct(),
        splitters.compound_key(
            sort_key, splitters.sortable_integer(col("doc_id"))
        ).alias("key"),
        greatest((record_size() if size is None else size).cast("long"), lit(1)).alias(
            "size"
        ),
    )
    with temporary_steps(docs.sparkSession, "sharding") as scratch:
        keys = scratch.store(keyed.select("key", "size"), "keys")
        total = keys.agg(F.sum("size")).first()[0] or 1
        bounds, ranges = _plan_ranges(keys, total, num_shards, tolerance, range_bytes)

    num_tasks = splitters.range_count(
        total, shuffle_partitions(docs.sparkSession), range_bytes
    )
    counts, placements = [0] * num_shards, []
    for r in ranges:
        shard = r.part(num_shards, total)
        placements.append(
            {"task": r.part(num_tasks, total), "shard": shard, "first": counts[shard]}
        )
        counts[shard] += r.records

    lookup = literal_array(placements, "struct<task: int, shard: int, first: long>")
    ranged = keyed.withColumn("range", splitters.find_range_index(col("key"), bounds))
    ranged = ranged.withColumn("placement", lookup[col("range")]).select(
        "*", "placement.*"
    )
    rank = row_number().over(
        Window.partitionBy("task", "shard", "range").orderBy("key")
    )
    result = ranged.repartitionById(num_tasks, "task").withColumn(
        "slot", col("first") + rank - 1
    )
    return columns.unpack_row_struct(result, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write :func:`assign_shards` output to a new directory as ``shard=<n>``, sorted by slot."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
