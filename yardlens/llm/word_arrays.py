"""The words of an Arrow batch as one Arrow array, so that they compare exactly and without Python loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes that belong to words when words are separated by ASCII white space.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False
# Bytes of ASCII letters and digits, and of all characters beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_words(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Maximal runs of ``inside`` bytes, and the first word of each text.

    ``raw`` and ``offsets`` are those of ``utf8_buffer``. ``lower`` lower-cases A-Z.
    Returns the words in text order and ``len(texts) + 1`` offsets into them.
    """
    within = np.concatenate([[False], inside[raw], [False]])
    starts = within[1:-1] & ~within[:-2]
    ends = within[1:-1] & ~within[2:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    starts[edges] = within[1:-1][edges]
    ends[edges - 1] = within[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    data = raw[within[1:-1]]
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=places[1:])
    buffers = [None, pa.py_buffer(places), pa.py_buffer(_LOWER[data] if lower else data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.searchsorted(starts, offsets)


def codes(values: pa.Array | np.ndarray) -> tuple[np.ndarray, int]:
    """Number equal values alike from 0, and how many differ."""
    encoded = (values if isinstance(values, pa.Array) else pa.array(values)).dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(encoded.dictionary)
