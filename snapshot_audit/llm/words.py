"""Hashes of the words of many texts at once, from Arrow's text buffers.

A word's hash is a polynomial over its bytes, so the sums over all words of a
batch come from one pass of array operations instead of a loop over words.
A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_up = np.ones(1, np.uint64)
_down = np.ones(1, np.uint64)


def _byte_values(inside: np.ndarray) -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[~inside] = 0
    return values


_ALL = np.arange(256)
#: Bytes of words set apart by white space only, and of words without ASCII punctuation.
SPACED = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))
ALPHANUMERIC = (_ALL >= 128) | np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
_VALUES = {"spaced": (SPACED, _byte_values(SPACED)), "alphanumeric": (ALPHANUMERIC, _byte_values(ALPHANUMERIC))}


def flat(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    text = text.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    if not len(text) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _up, _down
    if len(_up) < n:
        steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        steps[:, 0] = 1
        _up, _down = np.multiply.accumulate(steps, axis=1)
    return _up, _down


def fold(values: np.ndarray, first: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """One hash per run of ``values``; run k begins at ``first[k]`` (ascending, none empty).

    With ``table``, values are looked up in it a segment at a time.
    """
    out = np.empty(len(first), np.uint64)
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(first, first[i] + _SEGMENT)))
        low, high = int(first[i]), int(first[j]) if j < len(first) else len(values)
        up, down = _powers(max(high - low, _SEGMENT))
        part = values[low:high] if table is None else table[values[low:high]]
        at = first[i:j] - low
        out[i:j] = np.add.reduceat(part * up[: high - low], at) * down[at]
        i = j
    return mix(out)


def word_hashes(text: pa.Array, kind: str = "spaced") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (and the end)."""
    inside, table = _VALUES[kind]
    data, offsets = flat(text)
    is_word = inside[data]
    start = is_word.copy()
    start[1:] &= ~is_word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = is_word[heads]
    first = np.flatnonzero(start)
    return fold(data, first, table), np.searchsorted(first, offsets)


def shingles(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one has none.

    Returns the hashes in order and the index of each text's first (and the end).
    """
    count = np.diff(begins)
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    for j in range(size):
        out += padded[j : j + len(words)] * odd[j]
    for n in range(1, size):
        at = begins[:-1][count == n]
        out[at] = sum((padded[at + j] * odd[j] for j in range(n)), np.zeros(len(at), np.uint64))
    per_text = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    keep = np.arange(len(words)) - np.repeat(begins[:-1], count) < np.repeat(per_text, count)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(per_text)])


def pieces(batch: pa.RecordBatch, text: str, size: int = 1 << 23, rows: int = 4096):
    """Cut a batch into slices of about ``size`` bytes of text and at most ``rows`` rows, whole rows each."""
    _, offsets = flat(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = min(at + rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1))
        yield batch.slice(at, end - at)
        at = end
