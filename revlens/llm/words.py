"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a longest run of word bytes of the UTF-8 text. All bytes of non-ASCII
characters are word bytes, and A-Z count as a-z.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are scanned at a time; one longer text makes a longer scan.
SCAN_BYTES = 1 << 20
#: Bytes that are hashed at a time. Every Python worker holds two tables of this length, and temporary ones while it hashes.
_HASH_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15

_codes = np.arange(256)
#: Words end only at white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Words are runs of letters, digits and any non-ASCII character.
ALPHANUMERIC = (
    (_codes >= 0x80)
    | ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
)
_VALUES = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint64) + np.uint64(1)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None


def give_back_memory() -> None:
    """Return freed memory to the system: Arrow and the C library keep it, and Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _HASH_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _HASH_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts and ends in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: int, most: int = SCAN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs with about ``most`` bytes of text each."""
    if not batch.num_rows:
        return
    _, at = text_buffers(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
    give_back_memory()


def scan(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words of each text (null: 0)."""
    data, at = text_buffers(texts)
    inside = word_bytes[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return _hashes(data, starts, ends), np.diff(np.searchsorted(starts, at))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte ranges, from prefix sums over blocks of whole words."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _HASH_BYTES, side="right")))
        n = int(ends[j - 1] - base)
        up, down = (_UP, _DOWN) if n <= _HASH_BYTES else (_powers(_BASE, n), _DOWN)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[base : base + n]] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * down[starts[i:j] - base]
        i = j
    return mixed(out)
