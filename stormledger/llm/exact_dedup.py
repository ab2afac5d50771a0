"""Exact deduplication by sorting on content and comparing adjacent rows.

The normalised bytes are range-partitioned on sampled split points, and Spark's external sort makes
equal texts adjacent within each partition. A split point combines a text prefix, a hash of the full
text and an id, so neither a common prefix nor a large duplicate group can skew a partition. The
hash is only used for partitioning: equality is always decided by a full byte comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from stormledger.llm import columns, splitters
from stormledger.llm.scratch import literal_array, stored
from stormledger.operators.partitions import shuffle_partitions

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SPLITTER_BYTES = 24


def normalised_bytes() -> Column:
    """Return the text as UTF-8, with each ASCII whitespace run collapsed to a space, untrimmed."""
    return regexp_replace(columns.text(), _WHITE_SPACE, " ").cast("binary")


def _content_key(content: Column) -> Column:
    prefix = splitters.sortable_bytes(substring(content, 1, _SPLITTER_BYTES))
    return splitters.compound_key(prefix, splitters.sortable_integer(xxhash64(content)))


def _sort_key(content_key: Column) -> Column:
    return splitters.compound_key(
        content_key, splitters.sortable_integer(col("doc_id"))
    )


def _sample_split_points(docs: DataFrame, range_bytes: int) -> list[str]:
    size = octet_length(columns.text()).cast("long") + _SPLITTER_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 1
    num_ranges = splitters.range_count(
        total, shuffle_partitions(docs.sparkSession), range_bytes
    )
    key = _sort_key(_content_key(normalised_bytes()))
    return splitters.sample_split_points(
        docs, key, size * (num_ranges / total), col("doc_id")
    )


def _flag_run_starts(df: DataFrame, partition_col: str) -> DataFrame:
    """Sort by content and id, number runs of equal content and flag each first row as ``kept``."""
    window = Window.partitionBy(partition_col).orderBy(
        "content", asc_nulls_last("doc_id")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn(
        "kept", ~lag("content").over(window).eqNullSafe(col("content"))
    )
    return flagged.withColumn("run", count_if("kept").over(cumulative_window))


def _add_run_stats(df: DataFrame, partition_col: str, size: Column) -> DataFrame:
    run_window = Window.partitionBy(partition_col, "run")
    return df.withColumns(
        {
            "keep_id": F.min("doc_id").over(run_window),
            "group_size": F.sum(size).over(run_window),
        }
    )


def _sort_into_runs(
    docs: DataFrame, passthrough_cols: list[Column], range_bytes: int
) -> DataFrame:
    """Sort each range partition into runs of equal content.

    Content is retained only on the first row of runs that may cross a partition boundary.
    """
    bounds = _sample_split_points(docs, range_bytes)
    boundary_keys = literal_array(
        [bound.rpartition(" ")[0] for bound in bounds], "string"
    )
    content_key = col("content_key")
    range_index = col("range")
    partitioned = (
        docs.select(
            columns.doc_id(), normalised_bytes().alias("content"), *passthrough_cols
        )
        .withColumn("content_key", _content_key(col("content")))
        .withColumn("range", splitters.find_range_index(_sort_key(content_key), bounds))
        .repartitionById(len(bounds) + 1, "range")
    )
    starts_boundary_run = col("kept") & content_key.isin(
        get(boundary_keys, range_index - 1), get(boundary_keys, range_index)
    )
    runs = _flag_run_starts(partitioned, "range").withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(starts_boundary_run, col("content")),
            "content_key": when(starts_boundary_run, content_key),
        }
    )
    return stored(_add_run_stats(runs, "range", lit(1)), "content-runs")


def _flag_duplicates(
    docs: DataFrame, passthrough_cols: list[Column], range_bytes: int
) -> DataFrame:
    """Sort into runs, then merge runs split across partitions by comparing their first rows."""
    runs = _sort_into_runs(docs, passthrough_cols, range_bytes).withColumn(
        "part", struct("range", "run")
    )
    run_starts = runs.filter(col("content_key").isNotNull())
    merged = _add_run_stats(
        _flag_run_starts(run_starts, "content_key"), "content_key", col("group_size")
    )
    merged = merged.select(
        "part", struct("keep_id", "group_size", "kept").alias("whole")
    )
    # Small enough to broadcast: about two boundary runs per range, and at most MAX_RANGES ranges.
    return runs.join(broadcast(merged), "part", "left").withColumns(
        {
            "keep_id": coalesce("whole.keep_id", "keep_id"),
            "group_size": coalesce("whole.group_size", "group_size"),
            "kept": col("kept") & coalesce("whole.kept", lit(True)),
        }
    )


def find_exact_duplicates(
    docs: DataFrame, range_bytes: int = splitters.RANGE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    In each group with equal :func:`normalised_bytes`, exactly one row is kept: the one with the
    smallest id, nulls last. Null texts are treated as empty and so match each other. Identical rows
    each count toward the group size, and at most one is kept. Other columns are ignored.
    """
    flagged = _flag_duplicates(docs, [], range_bytes)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, range_bytes: int = splitters.RANGE_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return columns.unpack_row_struct(
        _flag_duplicates(docs, [columns.row_struct()], range_bytes).filter("kept")
    )
