"""Validate the assumptions behind the cost targets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from stormledger.functions.money import to_cents
from stormledger.operators.copies import (
    COPIES,
    count_copies,
    expand_copies,
    join_counted,
)
from stormledger.operators.joins import left_join_skewed
from stormledger.operators.ranking import head_and_tail
from stormledger.plans.facts.projects import aggregate_project_amounts
from stormledger.schemas import DISASTER, HA, IHP, ONA, PA
from stormledger.sources.tables import Sources

SPOT_CHECK_ROWS = 20


def _with_match_result(df: DataFrame, difference_expr: str) -> DataFrame:
    rounded = to_cents(difference_expr)
    return df.withColumns({"difference": rounded, "matches": rounded == 0})


def check_household_aid(summaries: DataFrame) -> DataFrame:
    """Check that each non-null household aid total equals its two components' sum, to the cent."""
    aid_df = summaries.select(
        DISASTER, col(IHP).alias("ihp"), col(ONA).alias("ona"), col(HA).alias("ha")
    )
    reported_df = aid_df.filter(isnotnull("ihp"))
    return _with_match_result(reported_df, "ihp - coalesce(ona, 0) - coalesce(ha, 0)")


def reconcile_project_totals(joined_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compare reported totals with project sums, to the cent, on joined rows before null filling.

    ``matches`` is null if either amount is null. ``passthrough_cols`` are included unchanged.
    """
    totals_df = joined_df.select(
        DISASTER,
        col(PA).alias("summary_pa"),
        to_cents("pa_total_obligated_sum").alias("project_sum"),
        *passthrough_cols,
    )
    return _with_match_result(totals_df, "summary_pa - project_sum")


def obligation_sign_counts(amount: Column) -> list[Column]:
    """Return aggregates for total, positive, zero, negative and null counts, and the minimum."""
    return [
        count("*").alias("project_rows"),
        count_if(amount > 0).alias("positive_rows"),
        count_if(amount == 0).alias("zero_rows"),
        count_if(amount < 0).alias("negative_rows"),
        count_if(isnull(amount)).alias("missing_rows"),
        F.min(amount).alias("min_obligated"),
    ]


def _weighted_reconciliation(sources: Sources) -> DataFrame:
    """Reconcile totals as weighted rows, so that each disaster is joined and rounded once."""
    declaration_counts = count_copies(sources.declarations, DISASTER)
    project_totals = declaration_counts.join(
        aggregate_project_amounts(sources.projects), DISASTER, "left"
    )
    reported_totals = count_copies(sources.summaries, DISASTER, PA)
    join_fn = partial(join_counted, key=DISASTER)
    joined_df = left_join_skewed(
        join_fn, project_totals, reported_totals, DISASTER, sources.crowded_disasters
    )
    return reconcile_project_totals(joined_df, COPIES)


def ihp_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that household aid equals housing aid plus other-needs aid in each summary."""
    return check_household_aid(Sources.stored(spark, data_dir).summaries)


def pa_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each declaration's reported public assistance total with its project sum."""
    return expand_copies(_weighted_reconciliation(Sources.stored(spark, data_dir)))


def reconciliation_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last 20 reconciled rows by disaster number, as a spot check."""
    reconciled_df = _weighted_reconciliation(Sources.stored(spark, data_dir)).filter(
        isnotnull(DISASTER)
    )
    return head_and_tail(
        reconciled_df.drop("difference", "matches"),
        SPOT_CHECK_ROWS,
        [DISASTER, "summary_pa"],
    )


def obligation_sign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the assumption that every project has a positive obligation."""
    return Sources.stored(spark, data_dir).projects.agg(
        *obligation_sign_counts(col("total_obligated"))
    )
