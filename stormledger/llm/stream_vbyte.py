"""Stream VByte codec: 32-bit integers in one to four bytes each (Lemire, Kurz and Rupp, 2018).

Lengths are stored separately from the data in control bytes, two bits per value, with the first
value in the lowest bits. Each control byte determines which of the 16 bytes of four decoded values
come from the data, so a lookup table of 256 masks allows branchless decoding of the whole stream.
"""

import numpy as np

from stormledger.workspace import register_pickle_by_value

GROUP_SIZE = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)

register_pickle_by_value(__name__)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // GROUP_SIZE)


def _masks(control: np.ndarray) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group."""
    padded = np.zeros(GROUP_SIZE * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control.tobytes(), padded.view(np.uint8).compress(_masks(control)).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of :func:`encode`."""
    masks = _masks(np.frombuffer(control, np.uint8))
    values = np.zeros(len(masks), np.uint8)
    values[np.flatnonzero(masks)] = np.frombuffer(data, np.uint8)
    return values.view("<u4")[:count]
