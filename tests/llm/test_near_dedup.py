"""Test weighted MinHash collision rates and compare near-duplicate clusters with brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stormledger.llm import near_dedup
from stormledger.llm.components import connected_components
from stormledger.llm.scratch import temporary_steps
from stormledger.llm.shingle_counts import map_counted_blocks
from stormledger.llm.shingles import mix64
from stormledger.llm.weighted_minhash import ConsistentSampler, MinHashSettings
from stormledger.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_words, collect_rows


def components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts, idf_floor):
    shingle_counts = [Counter(zip(*(words[i:] for i in range(5)))) for words in texts]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    log_base = len(texts) + 1
    idf = {
        key: idf_floor + (1 - idf_floor) * math.log(log_base / n, log_base)
        for key, n in doc_freq.items()
    }
    vectors = [
        Counter({key: n * idf[key] for key, n in counts.items()})
        for counts in shingle_counts
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(vectors), 2)
        if not left.keys().isdisjoint(right)
        and (left & right).total() >= 0.8 * (left | right).total()
    ]
    return components(range(len(texts)), edges)


def make_near_duplicate_texts(seed):
    """Generate texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(base_id, 120) + random_words(99, 40) * (base_id % 3)
        for base_id in range(6)
    ]
    for variant_id in range(240):
        words = list(rng.choice(texts))
        for edit_id in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"edit{variant_id}x{edit_id}"
        texts.append(words[: len(words) - rng.choice([0, 0, 0, 12])])
    return rng.sample(texts, len(texts))


def find_cluster_ids(spark, texts, settings=MinHashSettings()):
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    return dict(
        collect_rows(
            near_dedup.find_near_duplicates(docs_df, settings), "doc_id", "class_id"
        )
    )


@pytest.mark.parametrize("scale", [1.0, 1.3, 4.0])
def test_collision_rate_matches_weighted_jaccard_similarity(scale):
    shingles = mix64(np.arange(1, 401, dtype=np.uint64))
    left = np.random.default_rng(0).exponential(size=400).astype(np.float32)
    right = left[:350] * np.where(np.arange(350) % 2, scale, 1).astype(np.float32)
    overlap = np.minimum(left[:350], right).sum()
    sampler = ConsistentSampler(5000)
    collision_rate = np.mean(
        sampler.sample(shingles, left) == sampler.sample(shingles[:350], right)
    )
    assert collision_rate == pytest.approx(
        overlap / (left.sum() + right.sum() - overlap), abs=0.02
    )


@pytest.mark.parametrize("seed, floor", [(0, 0.5), (1, 0.0)])
def test_clusters_match_brute_force(spark, seed, floor):
    texts = make_near_duplicate_texts(seed)
    expected = brute_force_clusters(texts, floor)
    assert 10 < len(set(expected.values())) < 200
    assert find_cluster_ids(spark, texts, MinHashSettings(idf_floor=floor)) == expected


def test_comparison_count_is_linear_for_large_clusters_and_templates(
    spark, monkeypatch
):
    page = random_words(1, 200)
    template = random_words(2, 170)
    duplicates = [page] * 300 + [
        [*page[: i % 200], f"e{i}", *page[i % 200 :]] for i in range(600)
    ]
    templated_texts = [template + random_words(1000 + i, 30) for i in range(600)]
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("node", "host").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    cluster_ids = find_cluster_ids(spark, duplicates + templated_texts)
    assert cluster_ids == {i: 0 if i < len(duplicates) else i for i in range(1500)}
    assert sum(pair_counts) < 4 * len(cluster_ids)


def test_handles_edge_case_documents(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (7, " ONE\n"), (8, "one one"), (None, "one")]
    )
    actual = collect_rows(near_dedup.find_near_duplicates(docs_df), "*")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + 3
    assert {row[:2] for row in actual if not row[2]} == {(2, 1), (3, 1), (7, 4)}


def test_null_ids_do_not_skew_blocks(spark):
    docs_df = documents(spark, [(None, f"text number {i}") for i in range(600)])
    block_sizes = map_counted_blocks(
        docs_df,
        5,
        lambda block: [{"rows": len(list(block))}],
        pa.schema({"rows": pa.int64()}),
    )
    block_sizes = [size for (size,) in block_sizes.collect()]
    assert sum(block_sizes) == 600 and max(block_sizes) < 200


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(
        spark, [(3, "A b"), (4, "a  B"), (5, "c"), (5, "c"), (None, "c"), (None, "d")]
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "A b"), (5, "c"), (None, "c"), (None, "d")]
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(20)] + [(150, i) for i in range(100, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = components({node for edge in edges for node in edge}, edges)
    with temporary_steps(spark, "components") as steps:
        actual = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), steps
        ).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
