"""Canonical, length-limited Huffman codes over integer ids, coded and decoded a block at a time."""

from __future__ import annotations

import numpy as np

#: Longest code: a decoding table of 2^16 entries stays in a core's cache.
LIMIT = 16
#: Ids between two checkpoints, from which decoding can start.
STRIDE = 128


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code length of every id, 0 where ``counts`` is 0; none above LIMIT.

    Package-merge: the cheapest 2n-2 coins of LIMIT denominations. Needs
    2^LIMIT different ids at most.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << LIMIT:
        raise ValueError(f"{len(used)} different ids do not fit codes of {LIMIT} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    merged, is_coin = coins, []
    for _ in range(LIMIT):
        is_coin.append(np.ones(len(merged), bool) if not is_coin else from_coins)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([coins, pairs])
        rank = np.argsort(both, kind="stable")
        merged, from_coins = both[rank], rank < len(coins)
    take = 2 * len(used) - 2
    for level in reversed(is_coin):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Codebook:
    """Codes and decoding table that follow from the lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        self.order = used[np.lexsort((used, lengths[used]))]
        sizes = lengths[self.order].astype(np.int64)
        width = 1 << (LIMIT - sizes)
        ends = np.cumsum(width)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (ends - width) >> (LIMIT - sizes)
        self.table = np.zeros(1 << LIMIT, np.uint32)
        self.table[: ends[-1] if len(ends) else 0] = np.repeat(self.order, width)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Big-endian 32-bit words of the codes in a row, and the bit offset of every STRIDE-th id."""
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        at = end - size
        shifted = self.codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
        words = int(end[-1] + 31 >> 5) + 2 if len(ids) else 2
        # Codes do not overlap, so their sum per word is their union, exact in a float.
        high = np.bincount(at >> 5, (shifted >> np.uint64(32)).astype(np.float64), words)
        low = np.bincount((at >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        return (high + low).astype(">u4"), at[::STRIDE].astype(np.uint32)

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all stretches between checkpoints advance together."""
        bits = words.astype(np.uint64)
        pair = (bits[:-1] << np.uint64(32)) | bits[1:]
        at = checkpoints.astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for step in range(min(STRIDE, n)):
            at = np.minimum(at, 32 * len(pair) - 1)  # the last stretch may end early
            peek = (pair[at >> 5] >> (64 - LIMIT - (at & 31)).astype(np.uint64)) & np.uint64((1 << LIMIT) - 1)
            out[step] = self.table[peek]
            at = at + self.lengths[out[step]]
        return out.T.ravel()[:n]
