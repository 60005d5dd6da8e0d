"""Quality classifier: a sum of lookup tables over simple text statistics.

A generalised additive model with pairwise terms. Boosting visits the
statistics in turn; each time a shallow tree over the bins of one of them is
fitted to what the sum so far gets wrong, and added to that statistic's table.
Afterwards the same is done for the pairs that explain most of the rest.
Scoring looks up one number per statistic and pair and adds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.words import flat, pieces, word_hashes

#: Labelled rows that a fit reads at most; those with the smallest hash of their id.
MOST_LABELS = 50_000
BINS, PAIR_BINS, PAIRS = 64, 8, 6
ROUNDS, RATE = 150, 0.1
#: Byte classes whose share of the text is a statistic.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "#$%&*<>=_~^\\", "!?", ".,;:", "\n", "()[]{}\"'/-+@`")


def text_statistics(text: pa.Array) -> np.ndarray:
    """Statistics (texts x features) of whole texts; a null text counts as empty."""
    data, offsets = flat(text)
    n_bytes = np.diff(offsets)
    kind = np.zeros(256, np.uint8)
    for k, chars in enumerate(CLASSES, 1):
        kind[list(chars.encode())] = k
    kind[128:] = len(CLASSES) + 1
    full = np.flatnonzero(n_bytes)
    share = np.zeros((len(n_bytes), len(CLASSES) + 1))
    of = kind[data]
    for k in range(share.shape[1]):
        if len(full):
            share[full, k] = np.add.reduceat(of == k + 1, offsets[full], dtype=np.int64) / n_bytes[full]
    words, begins = word_hashes(text)
    n_words = np.diff(begins)
    again = np.zeros((2, len(words) + 1), np.int64)
    for gap in (1, 2):
        again[gap - 1, gap:-1] = words[gap:] == words[:-gap] if len(words) > gap else 0
    repeated = np.diff(np.cumsum(np.concatenate([[[0], [0]], again], 1), 1)[:, begins], axis=1) / np.maximum(n_words, 1)
    return np.column_stack([np.log1p(n_bytes), np.log1p(n_words), n_bytes / np.maximum(n_words, 1), share, repeated.T])


def _tree(gain: np.ndarray, weight: np.ndarray, splits: int = 3) -> np.ndarray:
    """Leaf value of every bin: up to ``splits`` cuts where they explain most."""
    g, h = np.cumsum(gain), np.cumsum(weight) + 1e-9
    edges = [0, len(gain)]
    part = lambda a, i, j: a[j - 1] - (a[i - 1] if i else 0)
    worth = lambda i, j: part(g, i, j) ** 2 / (part(h, i, j) + 1)
    for _ in range(splits):
        options = [(worth(i, k) + worth(k, j) - worth(i, j), k) for i, j in zip(edges, edges[1:], strict=False) for k in range(i + 1, j)]
        best = max(options, default=(0, 0))
        if best[0] <= 1e-6:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(j - i, part(g, i, j) / (part(h, i, j) + 1)) for i, j in zip(edges, edges[1:], strict=False)])


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Worth and leaf values of one cut along the rows and one along each half's columns."""
    best = (0.0, np.zeros_like(gain))
    for k in range(1, len(gain)):
        value = np.vstack([np.tile(_tree(gain[a].sum(0), weight[a].sum(0), 1), (len(gain[a]), 1)) for a in (slice(k), slice(k, None))])
        worth = float((value * gain - value**2 * weight / 2).sum())
        best = max(best, (worth, value), key=lambda x: x[0])
    return best


@dataclass
class AdditiveModel:
    """``intercept`` plus a table per statistic and per pair; ``cuts`` are the bins' lower ends."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        total = np.full(len(statistics), self.intercept)
        for column, cuts, table in zip(statistics.T, self.cuts, self.tables, strict=True):
            total += table[np.searchsorted(cuts, column, "right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], statistics[:, i], "right"), np.searchsorted(self.coarse[j], statistics[:, j], "right")]
        return 1 / (1 + np.exp(-total))

    def score(self, text: Column) -> Column:
        """Probability that a text is good, as a column expression."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            return pa.array(np.concatenate([np.zeros(0), *(self.probability(text_statistics(p.column(0))) for p in pieces(batch, "text"))]))

        return score(text)


def fit_additive_model(statistics: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn from labelled rows; with one class only, every text gets that class's share (none: 0.5)."""
    n = statistics.shape[1]
    rate = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(rate / (1 - rate)))
    if len(set(good.tolist())) < 2:
        none = [np.zeros(0)] * n
        return AdditiveModel(start, none, [np.zeros(1)] * n, none, [])
    between = lambda x, k: (lambda q: (q[1:] + q[:-1]) / 2)(np.unique(np.quantile(x, np.linspace(0, 1, k + 1), method="nearest")))
    cuts, coarse = ([between(c, k) for c in statistics.T] for k in (BINS, PAIR_BINS))
    bins, wide = ([np.searchsorted(c, x, "right") for c, x in zip(all_cuts, statistics.T, strict=True)] for all_cuts in (cuts, coarse))
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(len(good), start)

    def wrong():
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(n):
            gain, weight = (np.bincount(bins[f], v, len(tables[f])) for v in wrong())
            step = RATE * _tree(gain, weight)
            tables[f] += step
            total += step[bins[f]]

    def grid(i, j):
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        at = wide[i] * shape[1] + wide[j]
        return at, *(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in wrong())

    worth = sorted(combinations(range(n), 2), key=lambda p: -_pair_tree(*grid(*p)[1:])[0])[:PAIRS]
    pairs = [(i, j, np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for i, j in worth]
    for _ in range(ROUNDS // 3):
        for i, j, table in pairs:
            at, gain, weight = grid(i, j)
            step = RATE * _pair_tree(gain, weight)[1]
            table += step
            total += step.ravel()[at]
    return AdditiveModel(start, cuts, tables, coarse, pairs)


def held_out(id: str) -> Column:
    """Rows that no fit may learn from: a third of all ids, by checksum. Rows without id have no label and are not held out."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> AdditiveModel:
    """Fit to ``most`` labelled ids at most that are not held out; of rows that repeat an id, one counts.

    The ids are chosen from ``labels`` by hash before any text is measured.
    """

    def run(batches):
        for whole in batches:
            for batch in pieces(whole, "text"):
                rows = text_statistics(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(rows), pa.list_(pa.float64()))], ["id", "x"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    known = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max("quality").alias("good"))
    chosen = F.broadcast(known.where("id IS NOT NULL").where(~held_out("id")).orderBy(F.xxhash64("id"), "id").limit(most))
    measured = texts.join(chosen.select("id"), "id", "left_semi").mapInArrow(run, "id bigint, x array<double>").groupBy("id").agg(F.min("x").alias("x"))
    rows = measured.join(chosen, "id").orderBy(F.xxhash64("id"), "id").select("x", "good").collect()
    width = text_statistics(pa.array([""])).shape[1]
    return fit_additive_model(np.array([r["x"] for r in rows], float).reshape(-1, width), np.array([r["good"] for r in rows], float))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
