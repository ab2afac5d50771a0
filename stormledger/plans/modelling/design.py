"""Build model examples from fact rows: nine features, a label, encoding and train/test split."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnull,
    nullif,
    when,
    zeroifnull,
)

from stormledger.models import splits
from stormledger.models.encoding import Encoding, describe_levels
from stormledger.operators.copies import (
    COPIES,
    count_copies,
    explode_copies,
    repartition_copies,
)
from stormledger.operators.joins import filter_not_null, salted_join, skew_safe_join
from stormledger.plans.facts.declarations import build_weighted_declarations
from stormledger.plans.facts.summaries import with_cost_targets
from stormledger.plans.facts.table import select_weighted_facts
from stormledger.schemas import (
    CATEGORY_FEATURES,
    DISASTER,
    FEATURES,
    LOG_COST,
    NUMERIC_FEATURES,
)
from stormledger.sources.tables import Sources
from stormledger.workspace import materialize, output_path, store


def _build_labels(summaries: DataFrame) -> DataFrame:
    """Count summaries per disaster and label. The label is the log total cost, or 0 if null."""
    label = zeroifnull(LOG_COST).alias("label")
    targets = with_cost_targets(filter_not_null(summaries, DISASTER))
    return targets.groupBy(DISASTER, label).agg(count("*").alias("summaries"))


def _with_labels(features: DataFrame, labels: DataFrame, sources: Sources) -> DataFrame:
    joined_df = salted_join(features, labels, [DISASTER], sources.hot_disasters)
    return joined_df.withColumn(COPIES, col(COPIES) * col("summaries")).drop(
        "summaries"
    )


def build_weighted_examples(sources: Sources) -> DataFrame:
    """Build weighted examples with their disaster number, repartitioned across all tasks."""
    examples = _with_labels(
        build_weighted_declarations(sources), _build_labels(sources.summaries), sources
    )
    return repartition_copies(examples).select(DISASTER, *FEATURES, "label", COPIES)


def _mark_additional_labels(
    labelled_df: DataFrame, count_col: str = COPIES
) -> DataFrame:
    """Add a ``further`` column holding the label, or null if it is the disaster's minimum."""
    # Reference count_col: both join sides must read the same columns to reuse the shuffle exchange.
    guarded_label = when(col(count_col) > 0, col("label"))
    min_labels = labelled_df.groupBy(DISASTER).agg(F.min(guarded_label).alias("lowest"))
    joined_df = skew_safe_join(labelled_df, min_labels, [DISASTER], "left")
    return joined_df.withColumn("further", nullif("label", "lowest")).drop("lowest")


def _split(examples: DataFrame) -> DataFrame:
    return splits.split_rows(examples, identity=[DISASTER, *FEATURES, "further"]).drop(
        "further"
    )


def split_examples(sources: Sources) -> DataFrame:
    """Build examples like :func:`build_weighted_examples`, with a row-level 80/20 split.

    The split is keyed on disaster and features, not the label, so assignments are stable when a
    cost is revised. The label is only used to distinguish a disaster's additional summaries with
    different costs.
    """
    labels = _mark_additional_labels(_build_labels(sources.summaries), "summaries")
    features = count_copies(build_weighted_declarations(sources), DISASTER, *FEATURES)
    return _split(_with_labels(features, labels, sources))


def split_fact_rows(facts: DataFrame) -> DataFrame:
    """Build the same examples and split as :func:`split_examples` from an existing fact table."""
    label = zeroifnull(LOG_COST).alias("label")
    return _split(
        _mark_additional_labels(count_copies(facts, DISASTER, *FEATURES, label))
    )


@dataclass(frozen=True)
class Design:
    """Materialized examples, as weighted blocks ready to explode, and their fitted encoding."""

    examples: DataFrame
    encoding: Encoding

    @classmethod
    def of(cls, examples: DataFrame) -> "Design":
        """Materialize the examples for reuse across training and scoring, and fit the encoding.

        Raises:
            TypeError: A numeric feature still has a string or date type.
            ValueError: A label or an encoded feature is null or NaN.
        """
        numeric_encoding = Encoding(NUMERIC_FEATURES, {})
        numeric_encoding.require_numbers(examples)
        row_sum = sum(map(numeric_encoding.number, NUMERIC_FEATURES), col("label"))
        observation = Observation()
        invalid_count = count_if(isnull(row_sum) | isnan(row_sum)).alias("gaps")
        examples = materialize(examples.observe(observation, invalid_count), "examples")
        if observation.get.get("gaps"):
            raise ValueError(
                "Every example needs a number for each feature and for its label"
            )
        return cls(
            examples, Encoding.fit(examples, NUMERIC_FEATURES, CATEGORY_FEATURES)
        )

    @classmethod
    def unsplit(cls, spark: SparkSession, data_dir: str) -> "Design":
        """Build a design from all fact rows of the stored sources, without a train/test split."""
        return cls.of(build_weighted_examples(Sources.stored(spark, data_dir)))

    @classmethod
    def split_by_row(cls, spark: SparkSession, data_dir: str) -> "Design":
        """Build a design from all fact rows of the stored sources, holding out 20% of rows."""
        return cls.of(split_examples(Sources.stored(spark, data_dir)))

    def split_by_disaster(self) -> "Design":
        """Return a copy that holds out entire disasters instead of individual rows."""
        return replace(self, examples=splits.split_groups(self.examples, DISASTER))

    @property
    def train(self) -> DataFrame:
        """The training examples."""
        return splits.training_rows(self.examples)

    @property
    def test(self) -> DataFrame:
        """The held-out test examples."""
        return splits.held_out_rows(self.examples)


def one_hot_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the one-hot encoding levels and write them as a table for ``Encoding.from_levels``."""
    facts = select_weighted_facts(Sources.stored(spark, data_dir), *CATEGORY_FEATURES)
    levels = describe_levels(facts, CATEGORY_FEATURES, first_slot=len(NUMERIC_FEATURES))
    return store(levels, output_path(spark, output_dir, "one_hot_levels"))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every fact row as a numeric feature array and a label, without leakage or nulls."""
    design = Design.unsplit(spark, data_dir)
    encoded_df = design.encoding.with_features(design.examples)
    return explode_copies(encoded_df.select(DISASTER, "features", "label", COPIES))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every fact row to train (80%) or test (20%) with a reproducible random split."""
    return explode_copies(split_examples(Sources.stored(spark, data_dir)))


def disaster_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each disaster to a single split, so its cost cannot leak from train to test."""
    disasters = select_weighted_facts(Sources.stored(spark, data_dir), DISASTER)
    return splits.split_groups(
        disasters.withColumnRenamed(COPIES, "fact_rows"), DISASTER
    )
