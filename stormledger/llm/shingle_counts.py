"""Compute the corpus-wide document frequency of every shingle in every document.

One row per shingle would be several times larger than the text, and common shingles would be hot
keys. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block counts its
shingles locally and sends one packed request per hash bucket. The bucket sums the counts and
responds only for shingles found in multiple documents. No shingle table is broadcast or collected.

Shingles use 40-bit keys within a bucket, so about one in a million collides with another.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stormledger.llm import columns
from stormledger.llm.batches import decode_utf8
from stormledger.llm.shingles import shingle_hashes
from stormledger.workspace import register_pickle_by_value

BLOCK_BYTES = 6 * 1024 * 1024

_ROW_BYTES = 200
_KEY_BITS = 40
_KEY_MASK = 2**_KEY_BITS - 1
_MAX_BLOCKS = 2 ** (64 - _KEY_BITS) - 1
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)

register_pickle_by_value(__name__)


class CountedDocument(NamedTuple):
    """A document's sorted distinct shingles, with their term and document frequencies."""

    doc_id: int | None
    shingles: np.ndarray
    occurrences: np.ndarray
    documents_with: np.ndarray
    corpus_size: int


def _pack(values: np.ndarray) -> bytes:
    """Serialise integers at the minimum byte width, byte-shuffled for better compression."""
    width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    values.T[: packed[0]] = byte_planes
    return values.view("<u8").ravel()


def _unpack_column(messages: pa.Table, name: str) -> list[np.ndarray]:
    return [_unpack(packed) for packed in messages[name].to_pylist()]


def _build_message(
    block: int, bucket: int, keys: np.ndarray, counts: np.ndarray
) -> dict:
    return {
        "block": block,
        "bucket": bucket,
        "keys": _pack(keys),
        "counts": _pack(counts),
    }


def _distinct_shingles(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(shingle_hashes(text, width), return_counts=True)


def _shingle_addresses(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the high bits and its bucket-local key in the low bits."""
    return (shingles >> _KEY_BITS) % num_buckets << _KEY_BITS | shingles & _KEY_MASK


def _build_count_requests(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles = [
        _distinct_shingles(text, width)[0] for text in decode_utf8(block["text"])
    ]
    addresses, counts = np.unique(
        _shingle_addresses(np.concatenate(shingles), num_buckets), return_counts=True
    )
    bucket_ids = addresses >> _KEY_BITS
    offsets = [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1), len(bucket_ids)]
    keys = addresses & _KEY_MASK
    block_id = block["block"][0].as_py()
    messages = [
        _build_message(
            block_id, int(bucket_ids[start]), keys[start:end], counts[start:end]
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _build_count_responses(requests: pa.Table) -> pa.Table:
    request_keys = _unpack_column(requests, "keys")
    _, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(_unpack_column(requests, "counts")))[
        inverse
    ]
    per_request = np.split(
        totals, np.cumsum([len(keys) for keys in request_keys[:-1]], dtype=int)
    )
    bucket = requests["bucket"][0].as_py()
    messages = []
    for block, keys, counts in zip(
        requests["block"].to_pylist(), request_keys, per_request
    ):
        if (is_shared := counts > 1).any():
            messages.append(
                _build_message(block, bucket, keys[is_shared], counts[is_shared])
            )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _iter_counted_documents(
    block: pa.Table, responses: pa.Table, width: int, num_buckets: int, corpus_size: int
) -> Iterator[CountedDocument]:
    responses = responses.sort_by("bucket")
    block = block.sort_by("doc_id")
    keys = zip(responses["bucket"].to_pylist(), _unpack_column(responses, "keys"))
    sentinel = np.array([2**64 - 1], np.uint64)
    lookup = np.concatenate(
        [*(key | bucket << _KEY_BITS for bucket, key in keys), sentinel]
    )
    counts = np.concatenate([*_unpack_column(responses, "counts"), sentinel])
    for doc_id, text in zip(block["doc_id"].to_pylist(), decode_utf8(block["text"])):
        shingles, term_freqs = _distinct_shingles(text, width)
        addresses = _shingle_addresses(shingles, num_buckets)
        indices = lookup.searchsorted(addresses)
        doc_freqs = np.where(lookup[indices] == addresses, counts[indices], 1)
        yield CountedDocument(doc_id, shingles, term_freqs, doc_freqs, corpus_size)


def map_counted_blocks(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[Iterator[CountedDocument]], Iterator[dict]],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to each block's counted documents, sorted by id, and return its rows."""
    texts = docs.select(columns.doc_id(), columns.text_bytes())
    corpus_size, size = texts.agg(
        count("*"), F.sum(octet_length("text") + _ROW_BYTES)
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        _MAX_BLOCKS, max(4 * parallelism, math.ceil((size or 0) / block_bytes))
    )
    # Partition rows with null ids by text, or they would all land in one skewed block.
    partition_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
    blocks = texts.withColumn("block", pmod(partition_hash, num_blocks)).repartition(
        "block"
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, width, num_blocks)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = map_fn(
            _iter_counted_documents(block, responses, width, num_blocks, corpus_size)
        )
        return pa.Table.from_pylist(list(rows), schema)

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    requests = blocks.groupBy("block").applyInArrow(build_requests, message_schema)
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, message_schema
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(map_block, from_arrow_schema(schema))
