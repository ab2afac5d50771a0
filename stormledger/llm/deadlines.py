"""Earliest-deadline-first scheduling of unit-length jobs, parallelised over ranges of slots.

Ranges form the leaves of a binary tree of spans (Dekel and Sahni, 1983). A bottom-up pass finds
which jobs released in each span would fit if there were no backlog. A top-down pass assigns the
highest-priority jobs among those and the backlog to the span's first half, and the rest to its
second half. Each range is then scheduled independently, and the result is identical to a
sequential run from slot 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    overlay,
    position,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from stormledger.operators.partitions import shuffle_partitions

RANGE_SLOTS = 2048

_PRIORITY_COLUMNS = ("deadline", "stream")
_JOB_COLUMNS = (*_PRIORITY_COLUMNS, "turn", "release")


def _slot_range_id(slot: Column) -> Column:
    return call_function("div", slot, lit(RANGE_SLOTS))


def _repartition_by_range(jobs: DataFrame) -> DataFrame:
    return jobs.repartition(shuffle_partitions(jobs.sparkSession), "range")


def _assign_slots(jobs: DataFrame) -> DataFrame:
    """Assign each job the earliest free ``slot`` it can use in its ``range``, in priority order.

    Jobs that do not fit are dropped.
    """

    def schedule_job(state: Column, job: Column) -> Column:
        def reserve_slot(pos: Column) -> Column:
            assigned = array_append(
                state["served"], struct(job.alias("job"), pos.alias("at"))
            )
            slot_mask = overlay(state["free"], lit("x"), pos)
            new_state = struct(slot_mask.alias("free"), assigned.alias("served"))
            return when(pos > 0, new_state).otherwise(state)

        min_pos = (greatest(job["release"] - range_start, lit(0)) + 1).cast("int")
        # Wrap the search in a single-element array so that it is evaluated only once.
        return transform(
            array(position(lit("."), state["free"], min_pos)), reserve_slot
        )[0]

    range_start = col("range") * RANGE_SLOTS
    queues = jobs.groupBy("range").agg(
        sort_array(collect_list(struct(*_JOB_COLUMNS))).alias("queue")
    )
    entry_type = (
        f"struct<job:{jobs.select(*_JOB_COLUMNS).schema.simpleString()},at:int>"
    )
    initial_state = struct(
        lit("." * RANGE_SLOTS).alias("free"),
        array().cast(f"array<{entry_type}>").alias("served"),
    )
    scheduled = queues.select(
        "range", inline(aggregate("queue", initial_state, schedule_job)["served"])
    )
    return scheduled.select("job.*", (range_start + col("at") - 1).alias("slot"))


def _span_id(column: str, level: int) -> Column:
    return shiftright(column, level)


def _has_capacity(span: Column, is_candidate: Column, level: int) -> Column:
    """Return whether a job is a candidate for ``span`` and fits alongside its enclosed jobs."""
    is_total = col("level").eqNullSafe(level)
    target_span = when(is_total, _span_id("first", level)).when(
        isnull("level") & is_candidate, span
    )
    # Spread non-candidate rows over negative keys, which no span uses, to avoid partition skew.
    partition_key = coalesce(target_span, -1 - col("first"))
    window = Window.partitionBy(partition_key).orderBy(
        *map(asc_nulls_first, _PRIORITY_COLUMNS)
    )
    slots_needed = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return is_candidate & (slots_needed <= RANGE_SLOTS << level)


def _count_enclosed_jobs(jobs: DataFrame, levels: int) -> DataFrame:
    """Count the jobs that must run within each span, keyed by ``level`` and ``first`` range."""
    interval_counts = jobs.groupBy("first", "last").count()
    return (
        interval_counts.withColumn("level", explode(sequence(lit(0), lit(levels - 1))))
        .filter("shiftright(first, level) = shiftright(last, level)")
        .groupBy("level", expr("shiftleft(shiftright(first, level), level) AS first"))
        .agg(F.sum("count").alias("count"))
    )


def _assign_ranges(jobs: DataFrame, levels: int) -> DataFrame:
    """Return the jobs whose ``first`` and ``last`` ranges differ, with their assigned ``range``."""
    rank = row_number().over(
        Window.partitionBy("range", "release").orderBy(*_PRIORITY_COLUMNS)
    )
    ranked = _repartition_by_range(jobs.withColumn("range", col("first"))).withColumn(
        "rank", rank
    )
    # At most RANGE_SLOTS jobs with the same release time fit in a range; the rest need a later one.
    local_schedule = _assign_slots(ranked.filter(col("rank") <= RANGE_SLOTS)).select(
        "stream", "turn", "slot"
    )
    df = (
        jobs.filter("first < last")
        .join(local_schedule, ["stream", "turn"], "left")
        .withColumns({"fits_0": isnotnull("slot"), "count": lit(1)})
        .unionByName(_count_enclosed_jobs(jobs, levels), allowMissingColumns=True)
    )

    for level in range(levels - 1):
        span = _span_id("first", level)
        fits = col(f"fits_{level}")
        right_child = span.bitwiseOR(1)
        is_candidate = when(span < right_child, ~fits).otherwise(
            fits & (_span_id("last", level) > span)
        )
        fits_parent = _has_capacity(right_child, is_candidate, level) | (
            fits & ~is_candidate
        )
        df = df.withColumn(f"fits_{level + 1}", fits_parent)

    df = df.withColumn("range", lit(0).cast("long"))
    for level in reversed(range(levels)):
        span = _span_id("first", level)
        left_child = col("range") * 2
        is_enclosed = (span == left_child) & (_span_id("last", level) == left_child)
        is_candidate = (span < left_child) | (
            (span == left_child) & col(f"fits_{level}") & ~is_enclosed
        )
        in_left_child = is_enclosed | _has_capacity(left_child, is_candidate, level)
        df = df.withColumn("range", left_child + (~in_left_child).cast("long"))
    return df.filter("level IS NULL").select(*_JOB_COLUMNS, "range")


def earliest_deadline_first(jobs: DataFrame, num_slots: int) -> DataFrame:
    """Assign a ``slot`` to each job (``stream``, ``turn``, ``release``, ``deadline``).

    A feasible schedule must exist, with every job running before its deadline. Deadlines must not
    exceed ``num_slots`` and must be unique within a stream. Ties are broken by ascending stream.
    ``jobs`` is scanned several times.
    """
    levels = ((num_slots - 1) // RANGE_SLOTS).bit_length()
    jobs = jobs.withColumns(
        {
            "first": _slot_range_id(col("release")),
            "last": _slot_range_id(col("deadline") - 1),
        }
    )
    with_range = jobs.filter("first = last").select(
        *_JOB_COLUMNS, col("first").alias("range")
    )
    if levels:
        with_range = with_range.unionByName(_assign_ranges(jobs, levels))
    return _assign_slots(_repartition_by_range(with_range))
