"""Read and write binary token files, with ids ranked by frequency and Stream VByte encoded.

The 256 most frequent tokens take one data byte each, regardless of id. A token directory contains:

- ``ids_by_rank.u32``: the token id for each rank, as little-endian 32-bit integers;
- ``part-<n>.svb``: the magic bytes ``SVB1``, then a ``RECORD_HEADER``, control bytes and data
  bytes for each document, in ascending ``doc_id`` order across all part files;
- ``manifest``: a Parquet table with one row per part file. Spark commits it after the last part
  is written, so a directory without a manifest is incomplete.

Tasks stream the part files through PyArrow's file systems, one document at a time.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from stormledger.llm import splitters
from stormledger.llm.batches import SLICE_BYTES, slice_batches
from stormledger.llm.scratch import qualified_uri, temporary_steps, write_table
from stormledger.llm.stream_vbyte import control_size, decode, encode
from stormledger.llm.tokenizing import ID_TYPE, tokenize, vocabulary_size
from stormledger.operators.partitions import shuffle_partitions
from stormledger.sources import folders
from stormledger.workspace import register_pickle_by_value

MAGIC = b"SVB1"
# Fields: doc_id non-null flag, doc_id, token count, data size in bytes.
RECORD_HEADER = "<?qII"
RANK_FILE = "ids_by_rank.u32"
MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "part long, file string, first_doc_id long, documents long, tokens long"
)

register_pickle_by_value(__name__)


@contextmanager
def _atomic_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed tasks never publish partial files."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def _open(folder_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_stream(f"{folder}/{name}", buffer_size=SLICE_BYTES)


def _rank_ids_by_frequency(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return all token ids by descending corpus frequency, with ties broken by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(count_tokens, "id long, uses long")
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-frequencies, kind="stable").astype(ID_TYPE)


def _encode_records(
    tokens: DataFrame, ids_by_rank: np.ndarray, id_type: np.dtype
) -> DataFrame:
    """Encode each document as a binary record. Encoding first reduces the shuffle size."""
    rank_by_id = np.argsort(ids_by_rank).astype(ID_TYPE)

    def serialize(doc_id: int | None, ids: bytes) -> bytes:
        ranks = rank_by_id.take(np.frombuffer(ids, id_type))
        control, data = encode(ranks)
        header = struct.pack(
            RECORD_HEADER, doc_id is not None, doc_id or 0, len(ranks), len(data)
        )
        return header + control + data

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            records = list(
                map(serialize, batch["doc_id"].to_pylist(), batch["ids"].to_pylist())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "record": records})

    return tokens.mapInArrow(encode_batches, "doc_id long, record binary")


def _write_parts(records: DataFrame, bounds: list[str], folder_uri: str) -> DataFrame:
    """Write one part file per ``doc_id`` range, each in its own task, and return the manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = slice_batches(batches, "record")
        if (first_batch := next(batch_iter, None)) is None:
            return
        part_id = first_batch["part"][0].as_py()
        name = f"part-{part_id:06d}.svb"
        num_docs = 0
        num_tokens = 0
        with _atomic_file(folder_uri, name) as file:
            file.write(MAGIC)
            for batch in chain([first_batch], batch_iter):
                for record in batch["record"].to_pylist():
                    file.write(record)
                    num_docs += 1
                    num_tokens += struct.unpack_from(RECORD_HEADER, record)[2]
        yield pa.record_batch(
            {
                "part": [part_id],
                "file": [name],
                "first_doc_id": first_batch["doc_id"][:1],
                "documents": [num_docs],
                "tokens": [num_tokens],
            }
        )

    part_id = splitters.find_range_index(
        splitters.sortable_integer(col("doc_id")), bounds
    )
    partitioned = records.withColumn("part", part_id).repartitionById(
        len(bounds) + 1, "part"
    )
    return partitioned.sortWithinPartitions("doc_id", "record").mapInArrow(
        write, MANIFEST_SCHEMA
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    part_bytes: int = splitters.RANGE_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, write to ``folder`` and return the manifest.

    Null or empty text produces only the EOS token. Null ids sort first, duplicate rows are kept,
    and other columns are ignored. Raises ``FileExistsError`` if ``folder`` already exists.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    folders.create(spark, folder)
    folder_uri = qualified_uri(spark, folder)
    vocab_size = max(vocabulary_size(tokenizer_path), eos_id + 1)
    id_type = np.dtype("<u2") if vocab_size <= 2**16 else ID_TYPE

    with temporary_steps(spark, "tokenized") as scratch:
        tokens = tokenize(docs, tokenizer_path, eos_id, id_type)
        tokens = scratch.store(tokens.withColumn("size", octet_length("ids")), "tokens")
        ids_by_rank = _rank_ids_by_frequency(tokens, vocab_size, id_type)
        with _atomic_file(folder_uri, RANK_FILE) as file:
            file.write(ids_by_rank.tobytes())

        total = tokens.agg(F.sum("size")).first()[0] or 1
        num_parts = splitters.range_count(total, shuffle_partitions(spark), part_bytes)
        key = splitters.sortable_integer(col("doc_id"))
        bounds = splitters.sample_split_points(
            tokens, key, col("size") * (num_parts / total), key
        )
        manifest = _write_parts(
            _encode_records(tokens, ids_by_rank, id_type), bounds, folder_uri
        )
        return write_table(manifest, f"{folder}/{MANIFEST}")


def read_part(folder_uri: str, name: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the ``doc_id`` and token ids of each document in a part file, without using Spark."""
    with _open(folder_uri, RANK_FILE) as file:
        ids_by_rank = np.frombuffer(file.read(), ID_TYPE)
    with _open(folder_uri, name) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{name} is not a token file")
        while header := file.read(struct.calcsize(RECORD_HEADER)):
            has_id, doc_id, num_tokens, data_size = struct.unpack(RECORD_HEADER, header)
            control, data = file.read(control_size(num_tokens)), file.read(data_size)
            if len(data) < data_size:
                raise ValueError(f"{name} is cut off")
            ranks = decode(control, data, num_tokens)
            yield (doc_id if has_id else None), ids_by_rank.take(ranks)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and packed ``ids``."""
    folder_uri = qualified_uri(spark, folder)
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def read_batches(name: str, offset: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, ids in read_part(folder_uri, name):
            rows.append({"doc_id": doc_id, "start": offset, "ids": ids.tobytes()})
            offset += len(ids)
            if (offset - rows[0]["start"]) * ID_TYPE.itemsize >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_batches(part["file"], part["start"])

    # The unpartitioned window is safe: the manifest has at most MAX_RANGES rows, one per part.
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    parts = manifest.select(col("part").cast("int"), "file", offset.alias("start"))
    partitioned = parts.repartitionById(max(1, manifest.count()), "part")
    return partitioned.mapInArrow(read, "doc_id long, start long, ids binary")
