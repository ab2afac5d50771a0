"""Audit inconsistencies within and between declarations that would produce misleading features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stormledger.operators.copies import COPIES, count_copies, weighted_count
from stormledger.operators.joins import filter_not_null
from stormledger.plans.facts.declarations import (
    parse_weighted_declarations,
    with_date_features,
)
from stormledger.schemas import CATEGORY_FEATURES, DATE_COLUMNS, DISASTER
from stormledger.sources.tables import Sources


def declaration_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declarations with a missing or negative lag or duration, per year.

    Rows without a parseable declaration date are counted under a null year.
    """
    declarations = with_date_features(
        parse_weighted_declarations(Sources.stored(spark, data_dir))
    )
    return declarations.groupBy("declaration_year").agg(
        weighted_count().alias("declaration_rows"),
        weighted_count(where="incident_begin_date IS NULL").alias("without_begin"),
        weighted_count(where="incident_end_date IS NULL").alias("without_end"),
        weighted_count(where="declaration_lag_days < 0").alias("declared_before_begin"),
        weighted_count(where="incident_duration_days < 0").alias("ended_before_begin"),
    )


def conflicting_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disasters whose declarations share one cost but have conflicting categories or dates.

    Returns one row per disaster and column. ``variants`` counts distinct values, and
    ``dissenting_rows`` counts rows that differ from the mode. Nulls are ignored.
    """
    columns = [*CATEGORY_FEATURES, *DATE_COLUMNS]
    unpivoted_df = (
        filter_not_null(
            parse_weighted_declarations(Sources.stored(spark, data_dir)), DISASTER
        )
        .withColumns({name: col(name).cast("string") for name in DATE_COLUMNS})
        .unpivot([DISASTER, COPIES], columns, "column_name", "value")
    )
    return (
        count_copies(
            filter_not_null(unpivoted_df, "value"), DISASTER, "column_name", "value"
        )
        .groupBy(DISASTER, "column_name")
        .agg(
            count("*").alias("variants"),
            (F.sum(COPIES) - F.max(COPIES)).alias("dissenting_rows"),
        )
        .filter(col("variants") > 1)
    )
