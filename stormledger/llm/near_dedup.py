"""Near-duplicate detection using banded weighted MinHash, verified by weighted Jaccard similarity.

A cluster (``class_id``) is a connected component of the verified edges. No connection within an LSH
bucket is missed, even though the bucket's pairs are never enumerated:

1. Documents with identical shingles are collapsed into one node.
2. Each node is verified against one pivot per bucket. This resolves every bucket whose nodes end up
   in a single cluster, regardless of its size.
3. In the remaining buckets, a missing edge must connect two clusters through one of the rarest
   shingles of both nodes (prefix filtering; Xiao et al., 2008). Only these pairs are verified, so
   documents that merely share a passage or a template are not compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from stormledger.llm import columns
from stormledger.llm.batches import slice_batches
from stormledger.llm.components import connected_components
from stormledger.llm.scratch import IntermediateTables, stored, temporary_steps
from stormledger.llm.shingle_counts import map_counted_blocks
from stormledger.llm.weighted_minhash import (
    SKETCH_SCHEMA,
    MinHashSettings,
    sketch_block,
    sketched_vector,
    weighted_jaccard,
)
from stormledger.operators.joins import skew_safe_join
from stormledger.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the (``node``, ``host``) pairs that meet the threshold. ``host`` may be skewed."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_pairs = zip(batch["vector"], batch["host_vector"])
            is_similar = [
                weighted_jaccard(a.as_py(), b.as_py()) >= threshold
                for a, b in vector_pairs
            ]
            yield batch.select(["node", "host"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    with_node_vector = skew_safe_join(
        pairs.select("node", "host").distinct(), vectors, ["node"]
    )
    with_both_vectors = skew_safe_join(
        with_node_vector, vectors.toDF("host", "host_vector"), ["host"]
    )
    return with_both_vectors.mapInArrow(filter_similar_pairs, "node long, host long")


def _with_label(
    rows: DataFrame, labels: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the label of ``key`` as ``output_col``, defaulting to the key itself."""
    joined = skew_safe_join(rows, labels.toDF(key, "found"), [key], "left")
    return joined.withColumn(output_col, coalesce("found", key)).drop("found")


def _pivot_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each node with its buckets' pivots, the nodes with the lowest private weight ratio."""
    members = nodes.withColumn("band", explode("bands"))
    pivot_node = F.min(struct(col("private") / col("total"), "total", "node"))["node"]
    pivots = members.groupBy("band").agg(
        pivot_node.alias("host"), count("*").alias("size")
    )
    return skew_safe_join(members, pivots.filter("size > 1"), ["band"]).filter(
        "node != host"
    )


def _unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return the labelled nodes that share a bucket with another cluster."""
    members = nodes.select("node", "label", explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    return (
        skew_safe_join(members, buckets.filter("mixed"), ["band"], "semi")
        .drop("band")
        .distinct()
    )


def _prefixes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest shared with a similar node.

    ``room`` is an upper bound on the other node's total weight: the overlap is at most the suffix
    weight starting at this shingle, and must reach ``t / (1 + t)`` of the two totals combined.
    """

    def build_prefix(sketch: dict) -> pa.RecordBatch:
        shingles, weights = sketched_vector(sketch)
        suffix_weights = np.cumsum(weights[::-1], dtype=float)[::-1]
        upper_bounds = suffix_weights * (1 + threshold) / threshold - sketch["total"]
        prefix_len = np.count_nonzero(upper_bounds >= threshold * sketch["total"])
        node_columns = {
            name: np.full(prefix_len, sketch[name])
            for name in ("node", "label", "total")
        }
        return pa.record_batch(
            node_columns
            | {"shingle": shingles[:prefix_len], "room": upper_bounds[:prefix_len]}
        )

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles"):
            yield pa.concat_batches(
                [build_prefix(sketch) for sketch in batch.to_pylist()]
            )

    schema = "node long, label long, total double, shingle long, room double"
    return nodes.select("node", "label", "vector.*").mapInArrow(
        explode_prefixes, schema
    )


def _prefix_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-cluster candidate pairs, with the lower-weight node as ``host``.

    Nodes are first joined to per-cluster aggregates to avoid generating pairs within a cluster.
    """
    within_bounds = expr("host_total <= least(total, room) AND total <= host_room")
    hosts = prefixes.filter("room >= total").withColumnsRenamed(
        {"node": "host", "label": "class"}
    )
    bound_aggs = F.min("total").alias("host_total"), F.max("room").alias("host_room")
    candidate_clusters = (
        skew_safe_join(
            prefixes, hosts.groupBy("shingle", "class").agg(*bound_aggs), ["shingle"]
        )
        .filter(within_bounds & (col("label") != col("class")))
        .groupBy("node", "class", "total")
        .agg(F.max("room").alias("room"))
    )
    members = hosts.groupBy("host", "class").agg(*bound_aggs)
    return skew_safe_join(candidate_clusters, members, ["class"]).filter(within_bounds)


def _cluster_nodes(
    nodes: DataFrame, vectors: DataFrame, threshold: float, steps: IntermediateTables
) -> DataFrame:
    """Add the cluster ``label`` to each node."""
    labels = connected_components(
        _verified(_pivot_pairs(nodes), vectors, threshold), steps
    )
    nodes = steps.store(_with_label(nodes, labels, "node", "label"), "labelled")
    unresolved = skew_safe_join(_unresolved_nodes(nodes), vectors, ["node"])
    prefixes = steps.store(_prefixes(unresolved, threshold), "prefixes")
    pairs = steps.store(_prefix_pairs(prefixes), "pairs")
    if pairs.isEmpty():
        return nodes
    edges = _verified(pairs, vectors, threshold)
    cluster_edges = _with_label(
        _with_label(edges, labels, "node", "node"), labels, "host", "host"
    )
    return _with_label(
        nodes, connected_components(cluster_edges, steps), "label", "label"
    )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` for each input row.

    Matching ignores case and whitespace. A text shorter than one shingle only matches texts with
    the same words, so null and empty texts form one cluster. Rows with a null id are kept and have
    no cluster, and rows that share an id are treated as one document. Other columns are ignored.
    """
    with temporary_steps(docs.sparkSession, "near-dedup") as steps:
        sketch_fn = partial(sketch_block, settings=settings)
        sketches = map_counted_blocks(
            docs, settings.shingle_words, sketch_fn, SKETCH_SCHEMA
        )
        sketches = steps.store(sketches, "sketches")
        sampled = sketches.filter(col("total").isNotNull()).withColumnRenamed(
            "doc_id", "node"
        )
        vectors = sampled.select(
            "node", struct("total", "shingles", "weights").alias("vector")
        )
        representative = F.min(struct("node", "total", "private", "bands")).alias(
            "first"
        )
        nodes = (
            sampled.groupBy("fingerprint")
            .agg(representative)
            .select("fingerprint", "first.*")
        )
        nodes = _cluster_nodes(
            steps.store(nodes, "nodes"), vectors, settings.least_similarity, steps
        )

        matched = skew_safe_join(
            sketches, nodes.select("fingerprint", "label"), ["fingerprint"]
        )
        singletons = sketches.filter(col("fingerprint").isNull()).withColumn(
            "label", col("doc_id")
        )
        clusters = matched.unionByName(singletons).select(
            "doc_id", col("label").alias("class_id")
        )
        return stored(
            clusters.withColumn("kept", expr("doc_id <=> class_id")), "near-classes"
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicates` cluster, plus all null-id rows."""
    duplicates = find_near_duplicates(docs, settings).filter("NOT kept")
    rows = docs.select(columns.row_struct(), columns.doc_id())
    retained = rows.filter("doc_id IS NOT NULL").join(duplicates, "doc_id", "anti")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        retained.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")
    )
    return columns.unpack_row_struct(
        deduplicated.unionByName(rows.filter("doc_id IS NULL"))
    )
