"""Funded projects rolled up to one row per disaster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when, zeroifnull

from stormledger.functions.money import money_sum
from stormledger.operators.joins import filter_not_null
from stormledger.operators.quantiles import aggregate_with_median
from stormledger.schemas import DISASTER, PROJECT_AMOUNT_FEATURES, PROJECT_SIZE_FEATURES
from stormledger.sources.tables import Sources


def amount_aggregates() -> list[Column]:
    """Return aggregates for the ``pw_number`` count and the sum, mean and max of valid amounts."""
    amount_col = "total_obligated"
    return [
        count("pw_number").alias("pa_project_count"),
        money_sum(amount_col).alias("pa_total_obligated_sum"),
        try_divide(money_sum(amount_col), count(amount_col)).alias(
            "pa_total_obligated_mean"
        ),
        F.max(amount_col).alias("pa_total_obligated_max"),
    ]


def size_aggregates() -> list[Column]:
    """Return aggregates for the large and small project counts and the large project ratio.

    Sizes are matched case-insensitively. Projects with a null ``pw_number`` are not counted.
    """
    large_count, small_count = (
        expr(f"count(pw_number) FILTER (WHERE lower(project_size) = '{size}')")
        for size in ("large", "small")
    )
    ratio = zeroifnull(try_divide(large_count, large_count + small_count))
    return [
        large_count.alias("large"),
        small_count.alias("small"),
        ratio.alias("large_project_ratio"),
    ]


def aggregate_project_amounts(projects: DataFrame) -> DataFrame:
    """Aggregate the amount features per disaster, except the median, which requires a sort."""
    return (
        filter_not_null(projects, DISASTER).groupBy(DISASTER).agg(*amount_aggregates())
    )


def count_project_sizes(projects: DataFrame) -> DataFrame:
    """Aggregate the size features for each disaster with at least one non-null project size."""
    return (
        filter_not_null(projects, DISASTER, "project_size")
        .groupBy(DISASTER)
        .agg(*size_aggregates())
    )


def build_project_features(projects: DataFrame) -> DataFrame:
    """Compute all eight project features per disaster with a single shuffle of the projects.

    The size features are null when all of a disaster's project sizes are null.
    """
    aggregates = [
        *amount_aggregates(),
        *size_aggregates(),
        count("project_size").alias("sized"),
    ]
    rollup = aggregate_with_median(projects, DISASTER, "total_obligated", aggregates)
    size_cols = [
        when(col("sized") > 0, col(name)).alias(name) for name in PROJECT_SIZE_FEATURES
    ]
    return rollup.withColumnRenamed("median", "pa_total_obligated_median").select(
        DISASTER, *PROJECT_AMOUNT_FEATURES, *size_cols
    )


def pa_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's project count and sum, mean, exact median and max obligated amount."""
    features = build_project_features(Sources.stored(spark, data_dir).projects)
    return features.select(DISASTER, *PROJECT_AMOUNT_FEATURES)


def project_size_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's large and small project counts and its large project ratio."""
    return count_project_sizes(Sources.stored(spark, data_dir).projects)
