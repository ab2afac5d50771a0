"""Test range partitioning and size-balanced shard assignment."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from stormledger.llm import splitters
from stormledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, collect_rows, uses_python


def shard_sizes(assignments):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, _, text in assignments:
        slots_by_shard[shard].append(slot)
        sizes[shard] += len((text or "").encode()) + 8
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def place(sharded_df):
    return sorted(
        collect_rows(sharded_df, "shard", "slot", "doc_id", "text"),
        key=lambda row: row[:2],
    )


def test_range_index_matches_bisect_right(spark):
    keys_df = documents(spark, [(i, f"{i:02d}") for i in range(30)])
    cases = [
        [],
        ["10"],
        ["00", "05", "06", "29"],
        [f"{i:02d}" for i in range(3, 24, 3)],
    ]
    actual = collect_rows(
        keys_df,
        "text",
        *(splitters.find_range_index(col("text"), bounds) for bounds in cases),
    )
    assert all(
        indices == [bisect_right(bounds, key) for bounds in cases]
        for key, *indices in actual
    )


def test_shards_are_sorted_by_key_and_balanced_by_bytes(spark):
    rows = [(i, "x" * (5 if i < 0 else 90)) for i in range(-3000, 3000)]
    sharded_df = assign_shards(
        documents(spark, random.Random(0).sample(rows, len(rows))), 5
    )
    assert not uses_python(sharded_df)
    assignments = place(sharded_df)
    sizes = shard_sizes(assignments)
    assert [row[2:] for row in assignments] == rows
    assert list(sizes.values()) == pytest.approx([sizes.total() / 5] * 5, rel=0.005)


def test_skewed_key_is_split_across_shards(spark, tmp_path):
    rows = [(i, "the hot text" if i % 2 else f"text {i % 700}") for i in range(4000)]
    sharded_df = assign_shards(documents(spark, rows), 8, key="text")
    assignments = place(write_shards(sharded_df, str(tmp_path / "shards")))
    sizes = shard_sizes(assignments)
    assert [row[2:] for row in assignments] == sorted(rows, key=lambda row: row[::-1])
    assert list(sizes.values()) == pytest.approx([sizes.total() / 8] * 8, rel=0.005)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_each_row_is_assigned_exactly_one_slot(spark, rows):
    assignments = place(assign_shards(documents(spark, rows), 24))
    assert set(shard_sizes(assignments)) <= set(range(24))
    assert Counter(row[2:] for row in assignments) == Counter(rows)
