"""The fact table and the lightweight projections of it that most queries use.

A *fact row* joins a declaration to a funding summary of the same disaster. Duplicate declarations
are retained, so every row of a disaster carries its full cost, and duplicate summaries fan out
the disaster's rows. All joins operate on weighted declarations, which are only expanded back to
individual rows when a job returns or writes them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from stormledger.operators.copies import (
    COPIES,
    count_copies,
    expand_copies,
    join_counted,
)
from stormledger.operators.joins import (
    left_join_skewed,
    filter_not_null,
    salted_join,
    skew_safe_join,
)
from stormledger.operators.reports import union_all
from stormledger.plans.facts.declarations import (
    build_weighted_declarations,
    with_date_features,
)
from stormledger.plans.facts.projects import (
    build_project_features,
    aggregate_project_amounts,
)
from stormledger.plans.facts.summaries import with_cost_targets
from stormledger.schemas import (
    CATEGORY_FEATURES,
    COST,
    DECLARATIONS,
    DISASTER,
    LEAKAGE_COLUMNS,
    MISSING_FLAGS,
    PROJECT_FEATURES,
    SUMMARY_AMOUNTS,
)
from stormledger.sources.tables import Sources
from stormledger.workspace import output_path, store

FACT_TABLE = "fact_table"


def with_costs(
    features: DataFrame, summaries: DataFrame, hot_disasters: Sequence
) -> DataFrame:
    """Join weighted declarations to the amounts and cost targets of their disaster's summaries."""
    return salted_join(
        features, with_cost_targets(summaries), [DISASTER], hot_disasters
    )


def _build_funding_table(sources: Sources, rollup: DataFrame) -> DataFrame:
    """Add cost targets to the summaries with a non-null disaster and left join ``rollup``."""
    targets = filter_not_null(with_cost_targets(sources.summaries), DISASTER)
    return skew_safe_join(targets, rollup, [DISASTER], "left")


def join_sources(sources: Sources, rollup: DataFrame | None = None) -> DataFrame:
    """Left join weighted declarations to summaries and project features (31 columns, nulls kept).

    The two per-disaster tables are combined first, so the declarations are joined only once.
    ``rollup`` is an optional precomputed result of ``build_project_features``.
    """
    rollup = build_project_features(sources.projects) if rollup is None else rollup
    unmatched_rollup = rollup.join(
        sources.summaries.select(DISASTER).distinct(), DISASTER, "anti"
    )
    funding = union_all([_build_funding_table(sources, rollup), unmatched_rollup])
    features = build_weighted_declarations(sources)
    join_fn = partial(salted_join, keys=[DISASTER], hot_keys=sources.hot_disasters)
    return left_join_skewed(
        join_fn, features, funding, DISASTER, sources.crowded_disasters
    )


def fill_missing_values(joined_df: DataFrame) -> DataFrame:
    """Flag null summary amounts, then fill null amounts and project features with 0."""
    flags = [
        f"int(isnull({name})) AS {flag}"
        for name, flag in zip(SUMMARY_AMOUNTS, MISSING_FLAGS)
    ]
    filled_cols = {
        name: expr(f"coalesce({name}, 0)")
        for name in (*SUMMARY_AMOUNTS, *PROJECT_FEATURES)
    }
    return joined_df.selectExpr("*", *flags).withColumns(filled_cols)


def drop_rows_without_summary(joined_df: DataFrame) -> DataFrame:
    """Drop rows with no matching summary. A summary with all-null amounts costs 0 and is kept."""
    return filter_not_null(joined_df, COST)


def drop_leakage_columns(facts: DataFrame) -> DataFrame:
    """Drop any target leakage columns present, leaving the nine features and four targets."""
    return facts.drop(*LEAKAGE_COLUMNS)


def build_weighted_fact_table(sources: Sources) -> DataFrame:
    """Build the 36-column fact table as weighted rows."""
    features = build_weighted_declarations(sources)
    funding = _build_funding_table(sources, build_project_features(sources.projects))
    return fill_missing_values(
        salted_join(features, funding, [DISASTER], sources.hot_disasters)
    )


def build_weighted_model_table(sources: Sources) -> DataFrame:
    """Build weighted fact rows without leakage columns, skipping the unused project features."""
    facts = with_costs(
        build_weighted_declarations(sources), sources.summaries, sources.hot_disasters
    )
    return drop_leakage_columns(facts)


def select_weighted_facts(sources: Sources, *columns: str) -> DataFrame:
    """Return the given fact columns as weighted rows, without building the full table.

    Each side is projected to the requested columns and pre-aggregated, and the join multiplies
    the weights. This reduces even the largest disaster to one row per category, month, etc.
    State frequency is not supported, and ``pa_project_count`` is the only project feature available.
    """
    if "pa_project_count" in columns:
        funding = _build_funding_table(
            sources, aggregate_project_amounts(sources.projects)
        ).fillna(0, "pa_project_count")
    else:
        funding = with_cost_targets(sources.summaries)

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return count_copies(
            df, *[name for name in df.columns if name in (DISASTER, *columns)]
        )

    if date_features := set(columns) - {*CATEGORY_FEATURES, *funding.columns}:
        # Depend on the weight column to block predicate pushdown, which would parse dates twice.
        guarded_cols = {
            name: when(col(COPIES) > 0, col(name)) for name in date_features
        }
        declarations = pre_aggregate(
            with_date_features(sources.declarations)
        ).withColumns(guarded_cols)
    else:
        declarations = pre_aggregate(sources.unparsed(DECLARATIONS))
    return join_counted(declarations, pre_aggregate(funding), DISASTER).select(
        *columns, COPIES
    )


def fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table, write it to ``<output_dir>/fact_table`` and return the written rows."""
    facts = expand_copies(build_weighted_fact_table(Sources.stored(spark, data_dir)))
    return store(facts, output_path(spark, output_dir, FACT_TABLE))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and four targets of every fact row, ready for modelling."""
    return expand_copies(build_weighted_model_table(Sources.stored(spark, data_dir)))
