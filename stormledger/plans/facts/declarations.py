"""Declaration features: calendar fields, incident duration and state exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, month, quarter, year

from stormledger.functions.dates import elapsed_days
from stormledger.operators.joins import (
    broadcast_if_small,
    filter_not_null,
    skew_safe_join,
)
from stormledger.schemas import DATE_COLUMNS, DECLARATIONS, DISASTER
from stormledger.sources.tables import Sources, parse_text_columns, read_table


def with_date_features(declarations: DataFrame) -> DataFrame:
    """Add calendar fields, duration, lag and the open flag to declarations with parsed dates."""
    declaration_date, begin_date, end_date = DATE_COLUMNS
    return declarations.withColumns(
        {
            "declaration_year": year(declaration_date),
            "declaration_month": month(declaration_date),
            "declaration_quarter": quarter(declaration_date),
            "incident_duration_days": elapsed_days(begin_date, end_date),
            "declaration_lag_days": elapsed_days(begin_date, declaration_date),
            "incident_open_flag": isnull(end_date).cast("int"),
        }
    )


def count_by_state(declarations: DataFrame) -> DataFrame:
    """Count declaration rows with a non-null disaster number per state (not distinct disasters)."""
    frequency = count(DISASTER).alias("state_disaster_frequency")
    return filter_not_null(declarations, "state").groupBy("state").agg(frequency)


def with_state_frequency(df: DataFrame, state_counts: DataFrame) -> DataFrame:
    """Left join the counts from :func:`count_by_state`; null or unmatched states get null."""
    return skew_safe_join(df, broadcast_if_small(state_counts), ["state"], "left")


def parse_weighted_declarations(sources: Sources) -> DataFrame:
    """Return parsed, weighted declarations, deduplicated first to avoid parsing duplicates."""
    return parse_text_columns(sources.distinct_declarations)


def build_weighted_declarations(sources: Sources) -> DataFrame:
    """Return weighted declarations with all derived features."""
    state_counts = count_by_state(sources.unparsed(DECLARATIONS))
    return with_state_frequency(
        with_date_features(parse_weighted_declarations(sources)), state_counts
    )


def declaration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every declaration with parsed dates and the seven derived features."""
    declarations = Sources.stored(spark, data_dir).declarations
    return with_state_frequency(
        with_date_features(declarations), count_by_state(declarations)
    )


def state_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declaration count per state, which the models use as a measure of exposure."""
    return count_by_state(read_table(spark, data_dir, DECLARATIONS))
