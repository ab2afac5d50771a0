"""Tokenize whole documents using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator, Sequence
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stormledger.llm import columns
from stormledger.llm.batches import slice_batches
from stormledger.workspace import register_pickle_by_value

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = (
    "It's  a Test,\n\n of 1234 \t gaps.\nAnd   é ΣΑΣ 字 ~ the U.S.A., ends. ".encode()
)
_SEPARATOR = b" ~"
_WORDS_PER_CALL = 128
_TEXT_BATCH_BYTES = 3 * 1024 * 1024
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 64 * 1024 * 1024

register_pickle_by_value(__name__)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the largest token id plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def _bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text and word boundaries in UTF-8 data.

    A word ends at a space or line feed after a visible character, or at a comma or period after
    a letter.
    """
    after_letter = np.zeros(len(data) + 3, bool)
    after_letter[1:-2] = (data | 0x20) - ord("a") < 26
    after_visible = np.zeros(len(data) + 3, bool)
    after_visible[1:-2] = (data > 0x20) & (data < 0x7F)
    # Two-byte and three-byte characters with these lead bytes are never whitespace.
    after_visible[2:-1] |= (data > 0xC2) & (data < 0xE0)
    after_visible[3:] |= (data == 0xE0) | (data > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = after_visible[:-3] & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary[:-1] |= after_letter[:-3] & ((data == ord(",")) | (data == ord(".")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Tokenizer wrapper that caches ids per word to produce the same output several times faster.

    Falls back to encoding whole texts if a word's token ids depend on the surrounding words.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype = ID_TYPE):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._memo = _CACHE_SCHEMA.empty_table()
        self._separator = self._ids(_SEPARATOR)
        self.by_word = (
            self._by_word(pa.array([_PROBE_TEXT]))[0].as_py()
            == self._ids(_PROBE_TEXT).tobytes()
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each UTF-8 text."""
        if self.by_word:
            return self._by_word(texts)
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode("utf-8", "replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)

    def _encode_spaced(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode space-prefixed words in one call, or one by one if the separator is ambiguous."""
        if len(self._separator) == 1:
            ids = self._ids(_SEPARATOR.join(words) + _SEPARATOR)
            ends = (np.flatnonzero(ids == self._separator[0]) * ids.itemsize).tolist()
            if len(ends) == len(words):
                packed, width = ids.tobytes(), ids.itemsize
                return [
                    packed[prev + width : end]
                    for prev, end in zip([-width, *ends], ends)
                ]
        return [self._ids(word).tobytes() for word in words]

    def _encode_words(self, words: list[bytes]) -> pa.BinaryArray:
        batchable_mask = [word[0] == 0x20 and word[-1] > 0x20 for word in words]
        batchable_words = compress(words, batchable_mask)
        batches = iter(lambda: list(islice(batchable_words, _WORDS_PER_CALL)), [])
        batched_ids = chain.from_iterable(map(self._encode_spaced, batches))
        ids = [
            next(batched_ids) if is_batchable else self._ids(word).tobytes()
            for word, is_batchable in zip(words, batchable_mask)
        ]
        return pa.array(ids, pa.binary())

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        if self._memo.nbytes > _MAX_CACHE_BYTES:
            self._memo = _CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(self._memo["word"], words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(word_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._encode_words(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = pa.table([words.take(misses), new_ids], schema=_CACHE_SCHEMA)
        self._memo = pa.concat_tables([self._memo, new_entries]).combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.append(hits, misses).argsort()
        )

    def _by_word(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        data, text_offsets = _bytes_and_offsets(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = _binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = _bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _binary_array(ids, id_offsets[word_offsets.searchsorted(text_offsets)])


def tokenize(
    docs: DataFrame, path: str, eos_id: int, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Return ``doc_id`` and ``ids``: each text's token ids plus ``eos_id``, packed as ``id_type``.

    No other special tokens are added. The vocabulary file is read on the driver and broadcast to
    the executors, where each Python worker reuses its encoder across tasks.
    """
    with open(path, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(
            WordEncoder(file.read(), id_type)
        )
    eos_bytes = np.array([eos_id], id_type).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            ids = encoder.value.encode(batch["text"].cast(pa.binary()))
            ids_with_eos = pc.binary_join_element_wise(ids, eos_bytes, b"")
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    texts = docs.select(columns.doc_id(), columns.text_bytes())
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")
