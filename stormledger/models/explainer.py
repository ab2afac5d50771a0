"""Explain a forest's predictions as a base value plus one contribution per feature."""

from collections.abc import Iterator
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from stormledger.models.forest import Forest
from stormledger.models.shapley import shapley_values
from stormledger.models.trees import Tree
from stormledger.operators.partitions import repartition_by_row_count
from stormledger.workspace import register_pickle_by_value

# Each task explains all its vectors in one batch, since larger batches reuse more computation.
VECTORS_PER_TASK = 50_000

register_pickle_by_value(Tree.__module__, shapley_values.__module__)


class ForestExplainer:
    """Compute exact Shapley values, averaging branches by training weight for unknown features."""

    def __init__(self, spark: SparkSession, forest: Forest):
        trees = forest.trees(spark)
        # Hyperparameters bound the broadcast: 100 trees of depth 10 have at most 204,700 nodes.
        self._nodes = spark.sparkContext.broadcast([tuple(tree) for tree in trees])
        self._depth = forest.max_depth
        self.encoding = forest.encoding
        self.base_value = (
            fmean(tree.expected_value() for tree in trees) if trees else None
        )

    def with_attributions(self, df: DataFrame) -> DataFrame:
        """Add ``attributions`` for the ``features`` array. Deduplicate first: each row is costly.

        Triggers a count of ``df`` to size the partitions. The job fails if a row's feature count
        does not match the forest's.
        """
        return self._explain(repartition_by_row_count(df, VECTORS_PER_TASK))

    def encode_and_explain(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``attributions`` to rows with distinct ``inputs`` structs.

        The wide feature arrays are built after repartitioning to avoid shuffling them.
        """
        repartitioned_df = repartition_by_row_count(df, VECTORS_PER_TASK).select(
            "*", "inputs.*"
        )
        return self._explain(
            self.encoding.with_features(repartitioned_df).select(
                *df.columns, "features"
            )
        )

    def _explain(self, repartitioned_df: DataFrame) -> DataFrame:
        broadcast_nodes = self._nodes
        num_features = len(self.encoding.names)
        depth = self._depth

        @arrow_udf("array<double>")
        def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if not (chunks := list(batches)):
                return
            features = pa.concat_arrays(chunks)
            chunks.clear()
            if invalid_lengths := set(features.value_lengths().to_pylist()) - {
                num_features
            }:
                raise ValueError(
                    f"The forest takes {num_features} features, but got {invalid_lengths.pop()}"
                )
            trees = [Tree(*fields) for fields in broadcast_nodes.value]
            values = shapley_values(
                trees, depth, features.flatten().to_numpy().reshape(-1, num_features)
            )
            yield pa.ListArray.from_arrays(
                range(0, values.size + 1, num_features), values.ravel()
            )

        return repartitioned_df.withColumn("attributions", explain("features"))
