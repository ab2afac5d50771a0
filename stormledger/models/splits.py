"""Deterministic hash-based train/test splits, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sequence, size, when, xxhash64

from stormledger.operators.copies import BLOCK, COPIES, repartition_copies

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 1_000_000


def _is_test_sample(test_fraction: float, seed: int, *identity: Column | str) -> Column:
    return pmod(xxhash64(lit(seed), *identity), lit(_HASH_BUCKETS)) < round(
        test_fraction * _HASH_BUCKETS
    )


def split_rows(
    weighted_df: DataFrame,
    identity: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning each copy independently. A weighted row can appear in both splits.

    The ``identity`` columns must uniquely identify each weighted row.
    """
    blocks = repartition_copies(weighted_df).withColumn(
        "_row", xxhash64(*identity, BLOCK)
    )
    test_copies = F.filter(
        sequence(lit(1), COPIES),
        lambda copy_index: _is_test_sample(test_fraction, seed, "_row", copy_index),
    )
    return (
        blocks.withColumn(TEST, size(test_copies).cast("bigint"))
        .withColumn(TRAIN, col(COPIES) - col(TEST))
        .unpivot(weighted_df.drop(COPIES).columns, [TRAIN, TEST], "split", COPIES)
        .filter(col(COPIES) > 0)
    )


def split_groups(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by hashing ``key``, so that no group appears in both train and test."""
    is_test = _is_test_sample(test_fraction, seed, key)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def group_fold(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Return a group's 0-based cross-validation fold, independent of :func:`split_groups`."""
    return pmod(xxhash64(lit(seed), lit("fold"), key), lit(num_folds))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)
