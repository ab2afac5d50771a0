"""Approximate nearest neighbour search by inner product, using a distributed kd-tree.

The top levels of the tree are fitted on a sample and assign each projected vector to a cell; each
task builds the subtree for its own partition of a cell. A query searches its home cell (the one
containing it) first. The stopping criterion then uses the k-th best score from that cell to decide
which other cells to probe.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from stormledger.llm import columns
from stormledger.llm.kdtree import KdTree, box_distances, required_depth
from stormledger.llm.projected_search import Projection, Searcher
from stormledger.llm.scratch import literal_array, literal_table, stored
from stormledger.workspace import register_pickle_by_value

# Fit at most 4,096 cells, on at most 64 sampled vectors each. Oversized cells are split into parts.
MAX_TOP_DEPTH = 12
SAMPLES_PER_CELL = 64

_RESULT_SCHEMA = "query_id long, vec_id long, score double"

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    ``confidence`` is the minimum probability of finding a true neighbour, and therefore a lower
    bound on recall.

    A task holds up to twice ``cell_rows`` candidates and about ``query_block`` queries at a time.
    Candidates are replicated for each query block, so smaller blocks shuffle more data.
    """

    dimensions: int = 12
    confidence: float = 0.97
    cell_rows: int = 16_384
    query_block: int = 2048
    seed: int = 0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``squared_length`` for each valid embedding.

    A null component makes ``squared_length`` null, which drops the row. Single-precision vectors
    are sorted, shuffled and stored as floats, and cast to double only for arithmetic.
    """
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_float32 = ("embedding", "array<float>") in embeddings.dtypes
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
    return vectors.withColumn("squared_length", squared_norm).filter(
        "vec_id IS NOT NULL AND squared_length > 0 AND squared_length < double('inf')"
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _fit_top_level_tree(
    candidates: DataFrame, num_candidates: int, projection: Projection, cell_rows: int
) -> KdTree:
    depth = min(MAX_TOP_DEPTH, required_depth(num_candidates, cell_rows))
    sample_size = SAMPLES_PER_CELL * 2**depth
    sample_key = columns.uniform_hash("vec_id")

    def project(vectors: pa.Array) -> pa.Array:
        points = projection.of_candidates(_matrix(vectors, projection.width))
        return pa.array(list(points), pa.list_(pa.float64()))

    sampled = candidates.filter(sample_key < 2 * sample_size / num_candidates).select(
        sample_key.alias("draw"),
        arrow_udf(project, "array<double>")("vector").alias("point"),
    )
    points = sampled.orderBy("draw").limit(sample_size).toArrow()["point"]
    return KdTree(_matrix(points, projection.dimensions), depth)


def _splits_per_cell(df: DataFrame, num_cells: int, rows_per_split: int) -> Column:
    """Return the number of splits for each row's ``cell``, or 0 if ``df`` has no rows in it."""
    cell_sizes = dict(df.groupBy("cell").count().collect())
    split_counts = [
        math.ceil(cell_sizes.get(cell, 0) / rows_per_split) for cell in range(num_cells)
    ]
    return literal_array(split_counts, "int")[col("cell")]


def _hash_bucket(num_buckets: Column, key: str, salt: str) -> Column:
    return pmod(F.hash(key, lit(salt)), greatest(num_buckets, lit(1)))


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(when(num_buckets > 0, sequence(lit(0), num_buckets - 1)))


def _locate_cell(tree: KdTree, projection: Projection, is_query: bool) -> Column:
    project = projection.of_queries if is_query else projection.of_candidates

    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(project(_matrix(vectors, projection.width))))

    return arrow_udf(locate, "long")("vector")


def _cells_to_probe(tree: KdTree, projection: Projection) -> Column:
    def find_cells_in_range(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        queries = _matrix(vectors, projection.width)
        max_distances = map(
            projection.reach, np.linalg.norm(queries, axis=1), min_scores.to_pylist()
        )
        cells = [
            np.flatnonzero(box_distances(tree.lows, tree.highs, point) <= max_distance)
            for point, max_distance in zip(
                projection.of_queries(queries), max_distances
            )
        ]
        return pa.array(cells, pa.list_(pa.int64()))

    return arrow_udf(find_cells_in_range, "array<long>")("vector", "floor")


def _search_cells(
    index: DataFrame,
    probes: DataFrame,
    num_blocks: Column,
    projection: Projection,
    k: int,
) -> DataFrame:
    """Cogroup each query block with the candidates in its (``cell``, ``part``) and search them."""

    def search_group(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if candidates.num_rows and queries.num_rows:
            candidate_vectors = _matrix(candidates["vector"], projection.width)
            searcher = Searcher(
                projection, candidates["vec_id"].to_numpy(), candidate_vectors
            )
            query_vectors = _matrix(queries["vector"], projection.width)
            query_ids = queries["query_id"].to_pylist()
            min_scores = queries["floor"].to_pylist()
            neighbours = searcher.search_all(query_ids, query_vectors, k, min_scores)
            for query_id, (ids, scores) in zip(query_ids, neighbours):
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    group_keys = ["cell", "part", "block"]
    replicated = index.withColumn("block", _explode_buckets(num_blocks))
    bucketed = probes.withColumn("block", _hash_bucket(num_blocks, "query_id", "block"))
    return (
        replicated.groupBy(*group_keys)
        .cogroup(bucketed.groupBy(*group_keys))
        .applyInArrow(search_group, _RESULT_SCHEMA)
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` matches found per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, ties are broken by the smaller id, and a query never matches
    its own id. Rows with a null id are skipped, as are vectors that are null, zero or contain a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate candidates are returned
    once per occurrence, while queries are deduplicated by id.
    """
    candidates = _prepare_vectors(embeddings)
    queries = _prepare_vectors(queries)
    max_width = F.max(size("vector"))
    num_candidates, candidate_width, max_squared_norm = candidates.agg(
        count("*"), max_width, F.max("squared_length")
    ).first()
    queries = queries.groupBy("vec_id").agg(F.max("vector")).toDF("query_id", "vector")
    if not num_candidates or not (query_width := queries.agg(max_width).first()[0]):
        schema = "query_id long, rank int, vec_id long, score double"
        return literal_table(embeddings.sparkSession, [], schema)
    projection = Projection(
        max(candidate_width, query_width),
        math.sqrt(max_squared_norm),
        settings.dimensions,
        settings.confidence,
        settings.seed,
    )
    tree = _fit_top_level_tree(
        candidates, num_candidates, projection, settings.cell_rows
    )

    # Among identical vectors, only the k + 1 smallest ids can appear in a result. The hash comes
    # first in the partition key so that the sort compares full vectors only when hashes match.
    duplicate_rank = dense_rank().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("vec_id")
    )
    index = candidates.select("vec_id", "vector", duplicate_rank.alias("copy")).filter(
        col("copy") <= k + 1
    )
    index = stored(
        index.withColumn("cell", _locate_cell(tree, projection, False)), "vector-index"
    )
    num_parts = _splits_per_cell(index, len(tree.lows), 2 * settings.cell_rows)
    index = index.select(
        "vec_id",
        "vector",
        "cell",
        _hash_bucket(num_parts, "vec_id", "part").alias("part"),
    )

    def search(probes: DataFrame, part: Column, condition: Column) -> DataFrame:
        num_blocks = _splits_per_cell(probes, len(tree.lows), settings.query_block)
        return _search_cells(
            index,
            probes.withColumn("part", part).filter(condition),
            num_blocks,
            projection,
            k,
        )

    queries = stored(
        queries.withColumn("home", _locate_cell(tree, projection, True)), "queries"
    )
    home_part = _hash_bucket(num_parts, "query_id", "part")
    home_probes = queries.withColumns({"cell": col("home"), "floor": lit(-math.inf)})
    home_results = stored(search(home_probes, home_part, lit(True)), "home-neighbours")

    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    bounded = queries.join(
        home_results.groupBy("query_id").agg(kth_score), "query_id", "left"
    )
    bounded = bounded.withColumn("floor", coalesce("floor", lit(-math.inf)))
    bounded = stored(
        bounded.withColumn("cell", _cells_to_probe(tree, projection)), "query-reach"
    )
    is_unvisited = (col("cell") != col("home")) | (col("part") != home_part)
    other_results = search(
        bounded.withColumn("cell", explode("cell")),
        _explode_buckets(num_parts),
        is_unvisited,
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        home_results.unionByName(other_results)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
