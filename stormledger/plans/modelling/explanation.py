"""SHAP explanations of random forest predictions on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, posexplode

from stormledger.models.encoding import Encoding
from stormledger.models.explainer import ForestExplainer
from stormledger.models.forest import Forest, ForestSettings
from stormledger.operators.copies import (
    COPIES,
    count_copies,
    weighted_mean,
    explode_copies,
    repartition_copies,
    weighted_count,
)
from stormledger.operators.joins import skew_safe_join
from stormledger.operators.quantiles import low_cardinality_medians
from stormledger.operators.ranking import with_row_number
from stormledger.operators.reports import union_all
from stormledger.plans.modelling.design import Design
from stormledger.plans.modelling.training import ABLATED_FOREST, FOREST, fit_model
from stormledger.schemas import DISASTER
from stormledger.workspace import materialize


def explain_held_out(design: Design, explainer: ForestExplainer) -> DataFrame:
    """Return the distinct test ``inputs`` as weighted rows with ``features`` and ``attributions``.

    Many disasters share the same inputs, so each combination is explained only once.
    """
    distinct_inputs = count_copies(design.test, explainer.encoding.inputs())
    columns = ["inputs", "features", COPIES, "attributions"]
    return materialize(
        explainer.encode_and_explain(distinct_inputs).select(columns), "attributions"
    )


def _explode_attributions(shap_df: DataFrame) -> DataFrame:
    """Explode to one weighted row per feature ``slot``, with its ``value`` and ``attribution``."""
    exploded_df = shap_df.select(
        "*", posexplode("attributions").alias("slot", "attribution")
    )
    return exploded_df.select(
        "slot", get("features", "slot").alias("value"), "attribution", COPIES
    )


def summarise_attributions(shap_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Summarise attributions per feature: mean absolute value, range, exact median and direction.

    ``direction`` is the covariance of the feature's value and its attribution.
    """
    exploded_df = _explode_attributions(shap_df)
    covariance = weighted_mean("value * attribution") - (
        weighted_mean("value") * weighted_mean("attribution")
    )
    stats = exploded_df.groupBy("slot").agg(
        weighted_mean("abs(attribution)").alias("mean_abs"),
        F.min("attribution").alias("min_value"),
        F.max("attribution").alias("max_value"),
        covariance.alias("direction"),
    )
    medians = low_cardinality_medians(
        exploded_df, "slot", "attribution", "median_value"
    )
    summary = stats.join(medians, "slot").select(
        encoding.name_of("slot").alias("feature"),
        "slot",
        col("n").alias("test_rows"),
        "mean_abs",
        "min_value",
        "median_value",
        "max_value",
        "direction",
    )
    return with_row_number(summary, "importance_rank", [desc("mean_abs"), "slot"])


def attributions_by_value(shap_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return the test row count and the attribution mean and range per numeric feature value."""
    return (
        _explode_attributions(shap_df)
        .filter(col("slot") < len(encoding.numeric))
        .groupBy(encoding.name_of("slot").alias("feature"), "value")
        .agg(
            weighted_count().alias("test_rows"),
            weighted_mean("attribution").alias("mean_attribution"),
            F.min("attribution").alias("min_attribution"),
            F.max("attribution").alias("max_attribution"),
        )
    )


def _fit_and_explain(
    spark: SparkSession, data_dir: str, model_name: str, settings: ForestSettings
) -> tuple[DataFrame, Encoding]:
    design = Design.split_by_row(spark, data_dir)
    explainer = ForestExplainer(spark, fit_model(design, model_name, settings))
    return explain_held_out(design, explainer), explainer.encoding


def forest_shap_values(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the forest's prediction for every fact row, plus exact Shapley values for test rows.

    A row's prediction equals ``base_value`` plus the sum of its ``attributions``.
    """
    design = Design.split_by_row(spark, data_dir)
    forest = Forest.fit(design.train, design.encoding, settings)
    explainer = ForestExplainer(spark, forest)
    base_value = lit(explainer.base_value).cast("double").alias("base_value")

    def score(examples: DataFrame, *extra_cols: str) -> DataFrame:
        scored_df = design.encoding.with_features(forest.predict(examples))
        columns = [
            DISASTER,
            "features",
            "label",
            "split",
            "prediction",
            base_value,
            *extra_cols,
        ]
        return explode_copies(scored_df.select(*columns, COPIES))

    # Build the wide feature arrays after the join and repartition to avoid shuffling them.
    attributions = explain_held_out(design, explainer).select("inputs", "attributions")
    test_df = design.test.select("*", design.encoding.inputs())
    test_df = repartition_copies(skew_safe_join(test_df, attributions, ["inputs"]))
    return union_all([score(design.train), score(test_df, "attributions")])


def shap_summary(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank all features by mean absolute SHAP value on the test set."""
    return summarise_attributions(*_fit_and_explain(spark, data_dir, FOREST, settings))


def ablated_shap_summary(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank features for a forest trained without declaration type, the dominant feature."""
    return summarise_attributions(
        *_fit_and_explain(spark, data_dir, ABLATED_FOREST, settings)
    )


def shap_dependence(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    model_name: str = FOREST,
) -> DataFrame:
    """Return the effect of each numeric feature value (lag, month, etc.) on the predicted cost.

    Pass ``ABLATED_FOREST`` to see the effects without declaration type masking them.
    """
    return attributions_by_value(
        *_fit_and_explain(spark, data_dir, model_name, settings)
    )
