"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a skew-safe join, so nodes may have any degree. The number of steps
is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stormledger.llm.scratch import IntermediateTables
from stormledger.operators.joins import skew_safe_join


def _min_labels(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its label."""
    min_labels = _min_labels(edges).withColumnRenamed("node", "label")
    joined = skew_safe_join(edges, min_labels, ["label"], "left")
    return joined.select("node", coalesce("smallest", "label").alias("label"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum label, and connect its other labels to that minimum."""
    joined = skew_safe_join(edges, _min_labels(edges), ["node"])
    node = when(col("label") == col("smallest"), col("node")).otherwise(col("label"))
    return joined.select(node.alias("node"), col("smallest").alias("label")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every labelled node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "label")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return node_stats.filter("end = 0 AND edges > 1").count() == 0


def connected_components(
    pairs: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest id in its component.

    That id is returned as ``label`` and has no row of its own.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("label")
    )
    edges = intermediates.store(edges.filter("node > label"), "edges")
    while not _has_converged(edges):
        edges = intermediates.store(
            _small_star(intermediates.store(_large_star(edges), "large")), "small"
        )
    return edges
