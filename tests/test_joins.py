"""Frequency-weighted rows and joins that mitigate key skew."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stormledger.operators.copies import (
    count_copies,
    expand_copies,
    join_counted,
    split_into_blocks,
)
from stormledger.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    left_join_skewed,
    salted_join,
    skew_safe_join,
)
from stormledger.workspace import create_local_dataframe
from tests.comparing import assert_rows
from tests.plans import NO_BROADCASTS, final_plan, largest_partition_share, settings

JOIN_TYPES = ["inner", "left", "semi", "anti"]


@pytest.fixture
def rows(spark):
    keys = [1] * 40 + [None] * 20 + [0, 2, 3, 3]
    return create_local_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key bigint, at int"
    )


@pytest.fixture
def partners(spark):
    pairs = [(1, "a"), (1, "b"), (None, "c"), (0, "d"), (3, "e"), (4, "f")]
    return create_local_dataframe(spark, pairs, "key bigint, name string")


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(rows, partners, how):
    hot_keys = find_hot_keys(rows, "key", min_rows=10)
    assert hot_keys == [1, None]
    salted_df = salted_join(rows, partners, ["key"], hot_keys, how)
    assert_rows(salted_df, rows.join(partners, "key", how))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_safe_join_matches_plain_join(rows, partners, how):
    assert_rows(
        skew_safe_join(rows, partners, ["key"], how), rows.join(partners, "key", how)
    )


def test_left_join_skewed_matches_plain_left_join(rows, partners):
    join_fn = partial(skew_safe_join, keys=["key"])
    joined_df = left_join_skewed(join_fn, rows, partners, "key", crowded=[None, 1])
    assert_rows(joined_df, rows.join(partners, "key", "left"))


def test_salting_reduces_partition_skew_without_aqe(spark, skewed):
    distinct_keys_df = skewed.select("key").distinct()
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, NO_BROADCASTS | no_aqe_conf):
        salted_df = salted_join(
            skewed, distinct_keys_df, ["key"], find_hot_keys(skewed, "key")
        )
        assert largest_partition_share(skewed.join(distinct_keys_df, "key")) > 0.5
        assert largest_partition_share(salted_df) < 0.15


def test_skew_safe_join_with_aggregate_enables_aqe_skew_handling(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        assert "skew=true" not in final_plan(skewed.join(key_counts_df, "key"))
        assert "skew=true" in final_plan(skew_safe_join(skewed, key_counts_df, ["key"]))


def test_broadcasts_only_tables_within_row_limit(spark, rows, partners):
    with settings(spark, NO_BROADCASTS):
        broadcast_join_df, shuffle_join_df = (
            rows.join(broadcast_if_small(partners, max_rows), "key")
            for max_rows in (6, 5)
        )
        assert "BroadcastHashJoin" in final_plan(broadcast_join_df)
        assert "BroadcastHashJoin" not in final_plan(shuffle_join_df)
        assert_rows(broadcast_join_df, shuffle_join_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_counted_matches_plain_join_after_expansion(rows, partners, how):
    weighted_df = join_counted(
        count_copies(rows, "key"), count_copies(partners, "key"), "key", how
    )
    assert_rows(
        expand_copies(weighted_df), rows.join(partners, "key", how).select("key")
    )


def test_expand_copies_distributes_rows_across_partitions(spark):
    expanded_df = expand_copies(
        create_local_dataframe(spark, [("a", 100_001)], "key string, copies bigint")
    )
    assert expanded_df.count() == 100_001
    assert largest_partition_share(expanded_df) < 0.3


def test_split_into_blocks_bounds_block_count_and_size(spark):
    blocks_df = split_into_blocks(
        create_local_dataframe(spark, [(10**10 + 1,)], "copies bigint")
    )
    num_blocks, max_block_size, total = blocks_df.agg(
        count("*"), F.max("copies"), F.sum("copies")
    ).first()
    assert total == 10**10 + 1
    assert max(num_blocks, max_block_size) <= 10**5 + 1
