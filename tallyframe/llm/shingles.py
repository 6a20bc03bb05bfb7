"""Word shingles of whole texts as 64-bit hashes, computed for an Arrow column at a time.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased
and every other byte kept. Bytes of a slice of texts are hashed together with
numpy prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20  # texts hashed together; one longer text is a slice of its own

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse that are enough for a slice, made once per worker."""
    return _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse. Those for a longer text are not kept."""
    if n > SLICE_BYTES:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    up, down = _slice_powers()
    return up[:n], down[:n]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts: (first row, bytes, start offset of each text and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word; a word never reaches from one text into the next."""
    inside = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, the same wherever the span stands.

    ``byte_values`` gives each byte's 64-bit value; other values give an independent hash.
    """
    up, down = _power_tables(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_values[data] * up)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words of each text."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    starts, ends = word_edges(data, bounds)
    return span_hashes(data, starts, ends, _BYTE_VALUES), np.diff(np.searchsorted(starts, bounds))


def shingle_sets(
    texts: pa.Array, k: int = SHINGLE_WORDS, rename: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text: (first row, hashes ascending within each text, set sizes).

    A text of fewer than ``k`` words has its whole word sequence as the only
    shingle; a text without words has none. ``rename`` maps the hashes to others
    before they are sorted, to choose their order.
    """
    for first, data, bounds in text_slices(texts):
        hashes, counts = words(data, bounds)
        ends = np.cumsum(counts)
        begins = ends - counts
        per_text = np.where(counts == 0, 0, np.maximum(counts - k + 1, 1))
        owner = np.repeat(np.arange(len(counts)), per_text)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + begins[owner]
        room = ends[owner] - at
        out = np.zeros(len(owner), dtype=np.uint64)
        padded = np.concatenate((hashes, np.zeros(k, np.uint64)))
        for step in range(k):
            part = np.where(room > step, padded[at + step], np.uint64(0))
            out = out * np.uint64(_BASE) + part
        out = mix(out + np.minimum(room, k).astype(np.uint64))
        if rename is not None:
            out = rename(out)
        for end, size in zip(np.cumsum(per_text).tolist(), per_text.tolist()):
            out[end - size : end].sort()
        fresh = np.ones(len(out), dtype=bool)
        fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
        yield first, out[fresh], np.bincount(owner[fresh], minlength=len(counts))
