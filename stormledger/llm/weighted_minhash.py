"""TF-IDF shingle weights, weighted MinHash sketches and weighted Jaccard similarity.

Sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010):
the probability that two documents produce the same sample equals their similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from stormledger.llm.shingle_counts import CountedDocument
from stormledger.llm.shingles import GOLDEN_GAMMA, SHINGLE_WORDS, mix64
from stormledger.workspace import register_pickle_by_value

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "fingerprint": pa.binary(),
        "total": pa.float64(),
        "private": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)

_UNIFORMS_PER_SAMPLE = 5
_SHINGLES_PER_STEP = 128
_ROUNDING_TOLERANCE = 1e-6

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for weighted MinHash and LSH banding.

    With 20 bands of 5 samples, a pair with similarity 0.8 shares a band with probability 0.9996.

    The IDF is scaled to lie between ``idf_floor`` and 1; a floor of 0 gives standard TF-IDF.
    Standard weights make text shared by many near-duplicates negligible relative to their edits,
    so the largest duplicate clusters would be missed, increasingly so as the corpus grows.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 20
    samples_per_band: int = 5
    idf_floor: float = 0.5
    seed: int = 0

    @property
    def least_similarity(self) -> float:
        """The threshold minus a rounding tolerance, so pairs exactly at the threshold match."""
        return self.threshold - _ROUNDING_TOLERANCE


def tf_idf(document: CountedDocument, idf_floor: float) -> np.ndarray:
    """Compute shingle weights as ``tf * (floor + (1 - floor) * ln((N + 1) / df) / ln(N + 1))``."""
    idf = 1 - np.log(document.documents_with) / np.log(document.corpus_size + 1)
    return (document.occurrences * (idf_floor + (1 - idf_floor) * idf)).astype(
        np.float32
    )


class ConsistentSampler:
    """Consistent weighted sampler that derives randomness from hashing shingle and sample index."""

    def __init__(self, n_samples: int, seed: int = 0):
        n_salts = (_UNIFORMS_PER_SAMPLE + 1) * n_samples
        salts = mix64(
            (np.arange(1, n_salts + 1, dtype=np.uint64) + seed * n_salts) * GOLDEN_GAMMA
        )
        self._sample_salts = salts[:n_samples]
        self._factors = (salts[n_samples:].astype(np.uint32) | 1).reshape(
            -1, n_samples, 1
        )

    def _uniforms(self, shingles: np.ndarray) -> np.ndarray:
        """Hash shingles to uniform values in (0, 1) using MurmurHash3's 32-bit multipliers."""
        bits = self._factors * shingles.astype(np.uint32)
        for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            bits ^= bits >> shift
            bits *= multiplier
        return (bits >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash per sampled (shingle, quantized weight) pair."""
        sample_idx = np.arange(len(self._sample_salts))
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = slice(start, start + _SHINGLES_PER_STEP)
            *uniforms, beta = self._uniforms(shingles[chunk])
            r = -np.log(uniforms[0] * uniforms[1])
            c = -np.log(uniforms[2] * uniforms[3])
            t = np.floor(np.log(weights[chunk]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            selected_t = t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            is_new_min = log_a[sample_idx, min_idx] < min_log_a
            samples = np.where(
                is_new_min,
                shingles[chunk][min_idx] + selected_t * GOLDEN_GAMMA,
                samples,
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return mix64(samples ^ self._sample_salts)


def sketch_block(
    documents: Iterator[CountedDocument], settings: MinHashSettings
) -> Iterator[dict]:
    """Yield a ``SKETCH_SCHEMA`` row per document, with shared shingles and weights, rarest first.

    ``private`` is the total weight of shingles unique to the document. If that alone makes the
    threshold unreachable, the row contains only the id. An exact duplicate of an earlier document
    gets only its id and fingerprint.
    """
    sampler = ConsistentSampler(
        settings.bands * settings.samples_per_band, settings.seed
    )
    seen = set()
    for document in documents:
        sketch = {"doc_id": document.doc_id}
        weights = tf_idf(document, settings.idf_floor)
        is_shared = document.documents_with > 1
        total_weight = weights.sum(dtype=float)
        unique_weight = weights[~is_shared].sum(dtype=float)
        if (
            document.doc_id is not None
            and total_weight - unique_weight >= settings.least_similarity * total_weight
        ):
            content = document.shingles.tobytes() + document.occurrences.tobytes()
            sketch["fingerprint"] = fingerprint = xxh3_128_digest(content)
            if fingerprint not in seen:
                seen.add(fingerprint)
                signature = sampler.sample(document.shingles, weights).reshape(
                    settings.bands, -1
                )
                frequency_order = np.argsort(
                    document.documents_with[is_shared], kind="stable"
                )
                sketch |= {
                    "total": total_weight,
                    "private": unique_weight,
                    "bands": signature.sum(axis=1).view(np.int64),
                    "shingles": document.shingles[is_shared][frequency_order].tobytes(),
                    "weights": weights[is_shared][frequency_order].tobytes(),
                }
        yield sketch


def sketched_vector(sketch: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a sketch's shared shingles and their weights."""
    return np.frombuffer(sketch["shingles"], np.int64), np.frombuffer(
        sketch["weights"], np.float32
    )


def weighted_jaccard(left: dict, right: dict) -> float:
    """Return the exact weighted Jaccard similarity, ``sum(min weights) / sum(max weights)``."""
    (left_shingles, left_weights), (right_shingles, right_weights) = map(
        sketched_vector, (left, right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_shingles, right_shingles, True, return_indices=True
    )
    intersection = np.minimum(left_weights[left_idx], right_weights[right_idx]).sum(
        dtype=float
    )
    return intersection / (left["total"] + right["total"] - intersection)
