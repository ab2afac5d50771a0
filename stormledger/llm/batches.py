"""Helpers for Python tasks that process Arrow batches in slices of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.workspace import register_pickle_by_value

SLICE_BYTES = 1024 * 1024

register_pickle_by_value(__name__)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``max_bytes`` of ``column`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks and would retain freed memory that the JVM needs.
        pa.default_memory_pool().release_unused()


def decode_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode UTF-8 values, replacing invalid bytes with U+FFFD."""
    return (value.as_py().decode("utf-8", "replace") for value in texts)
