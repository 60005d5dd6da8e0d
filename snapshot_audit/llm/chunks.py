"""Corpus-wide counts for the keys of a chunk of documents.

A chunk is a batch of documents that one task read. It holds its different
keys once, with their counts. Chunks send those to be summed over the corpus and
get back what they need to know about their own keys, so that neither the
documents nor all of their keys' uses travel, and no table of all keys is
copied to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def new_chunks():
    """Numbers for the chunks of this task; unique among all tasks of a stored table."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**31 as compressed bytes, their lowest bytes first, then the next ones.

    Small numbers share their high bytes, which then take next to no space.
    """
    planes = np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return np.int64(len(values)).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(value: bytes) -> np.ndarray:
    size = int(np.frombuffer(value, "<i8", 1)[0])
    planes = np.frombuffer(pa.decompress(value[8:], 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<i4").reshape(size)


def expanded(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of many runs in a row: ``sizes[k]`` of them from ``begins[k]``."""
    upto = np.cumsum(sizes)
    return np.repeat(begins - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)
