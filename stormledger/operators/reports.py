"""Helpers for combining aggregation results into a single report table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stormledger.workspace import create_local_dataframe


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_named(dfs_by_name: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union DataFrames, prepending a ``key`` column with the name of each row's source."""
    return union_all(
        [df.select(lit(name).alias(key), "*") for name, df in dfs_by_name.items()]
    )


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row into a single wide row; empty inputs yield nulls."""
    union_df = union_all(dfs)
    return union_df.selectExpr(*[f"max({name}) AS {name}" for name in union_df.columns])


def with_row_count(df: DataFrame, output_col: str) -> DataFrame:
    """Add a column with the total row count, computed by a scalar subquery."""
    return df.withColumn(output_col, df.select(count("*")).scalar())


def fill_missing_groups(
    results_df: DataFrame, key: str, groups: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per listed group; missing ones get 0 in ``count_cols`` and null elsewhere."""
    groups_df = create_local_dataframe(
        results_df.sparkSession, [(group,) for group in groups], f"{key} string"
    )
    return groups_df.join(results_df, key, "left").fillna(0, list(count_cols))
