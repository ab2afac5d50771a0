"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into equal-sized blocks. For a source with weight ``w``, block
``j`` (zero-based) is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
after any ``t`` slots each source's block count differs from ``w * t`` by less than one
(Baruah et al., 1996).

Weights are integers, so the schedule repeats with a period equal to their sum. One period is
computed in parallel, regardless of its length, and every block's slot is derived from it.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from stormledger.llm import columns
from stormledger.llm.deadlines import earliest_deadline_first
from stormledger.llm.numbering import with_cumulative_offset
from stormledger.llm.scratch import literal_table, stored
from stormledger.operators.joins import skew_safe_join
from stormledger.operators.partitions import shuffle_partitions

# A mapping, or a DataFrame with one ``weight`` per ``source``. The ``None`` source is a single
# catch-all group for null sources and sources that are not listed.
Weights = Mapping[str | None, int] | DataFrame

TURNS_PER_CHUNK = 10_000
SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mixture",
)

# Stream keys are prefixed source names, so that the unnamed catch-all stream sorts last.
_NAMED, _UNNAMED = "0", "1"


def _size(size: Column | None) -> Column:
    return lit(1) if size is None else greatest(size.cast("long"), lit(1))


def _block_count(size: Column, block_size: int) -> Column:
    """Return the number of full blocks in a group of rows, with a minimum of one."""
    if block_size < 1:
        raise ValueError("block_size must be positive")
    return greatest(_integer_divide(F.sum(size), lit(block_size)), lit(1))


def _find_source_cap(size_counts: Mapping[int, int], coverage: float) -> int:
    """Return the lowest cap that retains ``coverage`` of all blocks, given source counts by size."""
    budget = Fraction(str(coverage)) * sum(
        size * count for size, count in size_counts.items()
    )
    remaining_sources = sum(size_counts.values())
    for size, count in sorted(size_counts.items()):
        if size * remaining_sources >= budget:
            return max(1, math.ceil(budget / remaining_sources))
        budget -= size * count
        remaining_sources -= count
    return max(size_counts)


def balanced_weights(
    docs: DataFrame,
    coverage: float = 0.8,
    *,
    size: Column | None = None,
    block_size: int = 1,
) -> DataFrame:
    """Return the most uniform ``weight`` per ``source`` that retains ``coverage`` of the corpus.

    Weights are block counts, so ``size`` and ``block_size`` must match those of the schedule. The
    largest sources are clipped to a common cap. All others, including the null source, are weighted
    by their actual size, so a tiny source is neither excluded nor ends the mixture early.
    """
    by_source = docs.groupBy(col("source").cast("string").alias("source"))
    source_sizes = stored(
        by_source.agg(_block_count(_size(size), block_size).alias("weight")),
        "source-sizes",
    )
    # Safe to collect: sources totalling n blocks have fewer than sqrt(2 n) distinct sizes.
    size_counts = dict(source_sizes.groupBy("weight").count().collect())
    if not size_counts:
        return _weight_table(docs.sparkSession, {None: 1})
    return source_sizes.withColumn(
        "weight", least("weight", lit(_find_source_cap(size_counts, coverage)))
    )


def _weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights
    records = [
        {"source": source, "weight": weight} for source, weight in weights.items()
    ]
    return literal_table(spark, records, "source string, weight long")


def _stream_key() -> Column:
    named_key = concat(lit(_NAMED), col("source").cast("string"))
    return coalesce(named_key, lit(_UNNAMED)).alias("stream")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _widen_to_decimal(value: Column) -> Column:
    """Cast to decimal, since block index times period overflows a long at billions of documents."""
    return value.cast("decimal(19, 0)")


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_widen_to_decimal(block) * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_widen_to_decimal(block + 1) * period + share - 1, share)


def _compute_shares(spark: SparkSession, weights: Weights) -> tuple[DataFrame, int]:
    """Return the ``share`` per ``stream`` (weight / GCD, null if zero) and the sum of shares."""
    weights = _weight_table(spark, weights)
    weight_counts = dict(weights.groupBy("weight").count().collect())
    if not any(weight_counts) or not all(
        isinstance(weight, int) and weight >= 0 for weight in weight_counts
    ):
        raise ValueError(
            "Weights must be whole numbers, some positive and none negative"
        )
    divisor = math.gcd(*weight_counts)
    share = nullif(_integer_divide(col("weight"), lit(divisor)), lit(0)).alias("share")
    period = sum(weight * count for weight, count in weight_counts.items()) // divisor
    return stored(weights.select(_stream_key(), share), "source-shares"), period


def schedule_period(shares: DataFrame, period: int) -> DataFrame:
    """Return the ``phase`` (slot within one period) of each (``stream``, ``turn``).

    Uses earliest-deadline-first scheduling, with ties broken by stream order.
    """
    share = col("share")
    chunk = col("chunk")
    turn = col("turn")
    chunk_starts = sequence(lit(0), share - 1, lit(TURNS_PER_CHUNK))
    chunk_end = least(chunk + TURNS_PER_CHUNK, share)
    turns = (
        shares.withColumn("chunk", explode(chunk_starts))
        .repartition(shuffle_partitions(shares.sparkSession), "stream", "chunk")
        .withColumn("turn", explode(sequence(chunk, chunk_end - 1)))
        .withColumn("release", _release_slot(turn, share, period))
        .withColumn("deadline", _deadline_slot(turn, share, period))
    )
    scheduled = earliest_deadline_first(turns, period)
    return scheduled.select("stream", "turn", col("slot").alias("phase"))


def _with_slots(blocks: DataFrame, turns: DataFrame, period: int) -> DataFrame:
    """Add the release, deadline and slot of each (``stream``, ``block``); null if no ``share``."""
    block, share = col("block"), col("share")
    blocks = blocks.withColumn("turn", block % share)
    return skew_safe_join(blocks, turns, ["stream", "turn"], "left").withColumns(
        {
            "weight": coalesce(share / period, lit(0.0)),
            "release": _release_slot(block, share, period),
            "deadline": _deadline_slot(block, share, period),
            "slot": _integer_divide(block, share) * period + col("phase"),
        }
    )


def _build_schedule(
    docs: DataFrame, weights: Weights, block_size: int, size: Column | None, seed: int
) -> DataFrame:
    num_blocks = _block_count(col("size"), block_size)
    shares, period = _compute_shares(docs.sparkSession, weights)
    turns = stored(schedule_period(shares, period), "source-turns")

    fallback_share = (
        shares.filter(col("stream") == _UNNAMED).agg(F.max("share")).first()[0]
    )
    rows = docs.select(
        columns.row_struct(), columns.doc_id(), _stream_key(), _size(size).alias("size")
    )
    rows = skew_safe_join(
        rows, shares.withColumn("listed", lit(True)), ["stream"], "left"
    )
    streams = rows.withColumns(
        {
            "stream": when(col("listed"), col("stream")).otherwise(_UNNAMED),
            "share": when(col("listed"), col("share")).otherwise(fallback_share),
        }
    )
    first_missing_blocks = streams.groupBy("stream", "share").agg(
        num_blocks.alias("block")
    )
    cutoff_slot = (
        _with_slots(first_missing_blocks, turns, period).agg(F.min("slot")).first()[0]
        or 0
    )

    sort_key = columns.uniform_hash("doc_id", seed=seed)
    with_offsets = with_cumulative_offset(
        streams, "offset", "stream", sort_key, ["doc_id"], col("size")
    )
    blocks = with_offsets.withColumn(
        "block", _integer_divide(col("offset"), lit(block_size))
    )
    return _with_slots(blocks, turns, period).withColumns(
        {
            "position": col("slot") * block_size + col("offset") % block_size,
            "in_mixture": coalesce(col("slot") < cutoff_slot, lit(False)),
            "progress": col("slot") / max(cutoff_slot, 1),
        }
    )


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``SCHEDULE_COLUMNS`` to every row of ``docs``, replacing columns with the same names.

    Weights and blocks are measured in documents, or in ``size`` units such as tokens (at least 1
    per document). A document belongs to the block it starts in. ``position`` is the sort key of the
    mixed stream. ``in_mixture`` is true until the first slot whose source is exhausted, after which
    the weights cannot be met without repeating documents. Later rows keep their slots, with gaps.

    Rows from an unweighted source get a null slot. A weighted source with no rows leaves its slots
    empty, and a source smaller than one block counts as one full block. Duplicate rows are
    scheduled independently, and document text is not inspected.
    """
    return columns.unpack_row_struct(
        _build_schedule(docs, weights, block_size, size, seed), *SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the ``in_mixture`` rows of :func:`schedule_sources`, unchanged, in schedule order."""
    mixture = _build_schedule(docs, weights, block_size, size, seed).filter(
        "in_mixture"
    )
    # Slots are uniformly distributed, so range-partition directly to avoid orderBy's sampling pass.
    num_partitions = shuffle_partitions(docs.sparkSession)
    partitioned = mixture.repartitionById(
        num_partitions, (col("progress") * num_partitions).cast("int")
    )
    return columns.unpack_row_struct(partitioned.sortWithinPartitions("position"))
