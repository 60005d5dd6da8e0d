"""Near-duplicate groups of documents by SetSketch registers.

A document's set is its distinct runs of words. Its sketch holds, for each of
128 hash functions, the exponentially spaced and truncated minimum over the
set. Sketches of parts merge by taking maxima, and two registers agree with a
probability close to the Jaccard similarity. Documents that agree on a whole
band of registers are candidates. A joint likelihood estimate from both
sketches sorts out most wrong candidates; the rest is decided on full sets.

No group is ever expanded into all its pairs. Equal word sequences become one
class first. In each band, members are compared with the band's most central
member; only members that this leaves apart are then compared with the others,
and only where a lower bound of their difference, from 2048 parity bits per
set, allows a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored
from snapshot_audit.llm.words import fold, mix, pieces, shingles, word_hashes

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Spacing, rate and largest value of the registers: fine enough that unequal minima rarely agree.
SPACING, RATE, LARGEST = 1.001, 20.0, 65534
#: Words of 64 parity bits per set: bit k is 1 if an odd number of the set's hashes fall on it.
PARITY = 32
#: Bits of a sort key that number the text within a slice; the other 52 are the hash.
_TEXT_BITS = np.uint64(12)
_FACTORS = np.random.default_rng(7).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Registers (texts x 128) of non-empty sets given as runs of hashes; repeats do not matter."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins) - 1, REGISTERS), np.uint32)
    step = 1 << 15
    i = 0
    while i < len(begins) - 1:
        j = max(i + 1, int(np.searchsorted(begins, begins[i] + step)) - 1)
        part, at = low[begins[i] : begins[j]], begins[i:j] - begins[i]
        for k in range(REGISTERS):
            h = part * _FACTORS[k]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x2C1B3C6D)
            h ^= h >> np.uint32(12)
            out[i:j, k] = np.minimum.reduceat(h, at)
        i = j
    rate = -np.log1p(-(out + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(rate) / np.log(SPACING)) + 32768, 0, LARGEST).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of two sketches (rows of registers) of sets of known size."""
    more, less = (a > b).sum(1).astype(float), (a < b).sum(1).astype(float)
    same = a.shape[1] - more - less
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    p, q = u * u * (same + less), v * v * (same + more)
    root = np.sqrt((p - q) ** 2 + 4 * less * more * (u * v) ** 2)
    return (p + q - root) / (2 * a.shape[1] * u * v)


def _distinct(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, sorted, and where they begin."""
    text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    key = np.sort((text << (np.uint64(64) - _TEXT_BITS)) | (values >> _TEXT_BITS))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    sizes = np.bincount((key >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64), minlength=len(begins) - 1)
    return key << _TEXT_BITS, np.concatenate([[0], np.cumsum(sizes)])


def _signatures(size: int):
    def run(batches):
        for whole in batches:
            for batch in pieces(whole, "text"):
                words, begins = word_hashes(batch.column("text"))
                values, starts = shingles(words, begins, size)
                _, sets = _distinct(values, starts)
                full = np.flatnonzero(np.diff(starts))
                registers = np.zeros((batch.num_rows, REGISTERS), np.uint16)
                bands = np.zeros((batch.num_rows, BANDS), np.uint64)
                same = np.zeros((2, batch.num_rows), np.uint64)
                if len(full):
                    registers[full] = sketch(values, np.append(starts[full], starts[-1]))
                    folded = registers[full].astype(np.uint64).reshape(-1, BANDS, ROWS)
                    for k in range(ROWS):
                        bands[full] = mix(bands[full] + folded[:, :, k] + np.uint64(k + 1))
                    bands[full] = mix(bands[full] + np.arange(BANDS, dtype=np.uint64))
                    same[0, full], same[1, full] = fold(words, begins[full]), fold(mix(words + np.uint64(1)), begins[full])
                offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
                empty = pa.array(np.diff(starts) == 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("text_hash"),
                        pa.array(np.diff(sets)),
                        *(pa.array(np.ma.masked_array(x.view(np.int64), np.diff(starts) == 0)) for x in same),
                        pa.array([x.tobytes() for x in registers], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()), mask=empty),
                    ],
                    ["id", "text_hash", "n", "same1", "same2", "registers", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches):
        for whole in batches:
            for batch in pieces(whole, "text", rows=1024):
                values, begins = _distinct(*shingles(*word_hashes(batch.column("text")), size))
                bits = 64 * PARITY
                at = np.repeat(np.arange(batch.num_rows) * bits, np.diff(begins)) + (mix(values) % np.uint64(bits)).astype(np.int64)
                odd = np.packbits(np.bincount(at, minlength=batch.num_rows * bits).astype(np.uint8) & 1).view(np.int64)
                lists = lambda ends, data: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), lists(begins, values.view(np.int64)), lists(np.arange(batch.num_rows + 1) * PARITY, odd)],
                    ["id", "runs", "parity"],
                )

    return run


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id: root is the smallest id reachable over links (a, b).

    Alternates two steps until nothing changes: each id passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
            .select("e.a", F.col("e.root").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        before = state


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    floor = percent / 100 - 5 * (0.25 / REGISTERS) ** 0.5

    @F.pandas_udf("boolean")
    def plausible(x, y, n_x, n_y):
        import pandas as pd

        if not len(x):
            return pd.Series([], dtype=bool)
        rows = [np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (x, y)]
        return pd.Series(likely_similarity(*rows, n_x.to_numpy(float), n_y.to_numpy(float)) >= floor)

    # Both sides of these joins grow with the corpus, so none is broadcast, however small it is today.
    side = lambda df, name, *cols: df.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in cols]).hint("merge")
    likely = (
        pairs.join(side(sketches, "a", "registers", "n"), "a")
        .join(side(sketches, "b", "registers", "n"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(plausible("registers_a", "registers_b", "n_a", "n_b"))
        .select("a", "b")
    )
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (
        likely.join(side(sets, "a", "runs"), "a")
        .join(side(sets, "b", "runs"), "b")
        .where(shared * 100 >= (F.size("runs_a") + F.size("runs_b") - shared) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word runs is at least ``percent`` %; component_id is the smallest
    id reachable over links. A text with fewer words is one run; null, empty and
    blank texts have n_shingles 0 and stand alone. Of rows that repeat an id, each
    text has its own links. Rows without id link others, but have the smallest id
    of their component only if one has an id.
    """
    texts = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = stored(
        texts.mapInArrow(_signatures(words), "id bigint, text_hash bigint, n bigint, same1 bigint, same2 bigint, registers binary, bands array<bigint>"),
        "sketches",
    )
    # Texts of equal words are one class, and any of its rows can stand for it. Classes are numbered in the
    # order of their smallest ids, so that the smallest class of a component holds its smallest id.
    classes = signed.where("same1 IS NOT NULL").groupBy("same1", "same2").agg(F.min("id").alias("first"), F.min(F.struct("id", "text_hash")).alias("row"))
    order = F.asc_nulls_last("first")
    classes = stored(classes.repartitionByRange(order).sortWithinPartitions(order).withColumn("class", F.monotonically_increasing_id()), "classes")
    numbers = classes.select("row", F.col("class").alias("id")).hint("merge")
    own = F.struct("id", "text_hash").alias("row")
    heads = signed.select(own, "n", "registers", "bands").join(numbers, "row").drop("row").dropDuplicates(["id"])
    banded = heads.select("id", F.explode("bands").alias("band"))
    busy = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowd = stored(banded.join(busy, "band"), "bands")
    central = crowd.groupBy("id").agg(F.sum("members").alias("weight"))
    sketches = stored(heads.join(central, "id").select("id", "n", "registers", "weight"), "candidates")
    wanted = numbers.join(sketches.select("id").hint("merge"), "id", "left_semi")
    sets = stored(texts.select(own, "text").join(wanted.hint("merge"), "row").select("id", "text").dropDuplicates(["id"]).mapInArrow(_sets(words), "id bigint, runs array<bigint>, parity array<bigint>"), "sets")

    weighed = crowd.join(sketches.select("id", "weight"), "id")
    leaders = weighed.groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
    stars = crowd.join(leaders, "band").select(F.col("id").alias("a"), (-F.col("top.minus")).alias("b")).where("a <> b").distinct()
    links = stored(_verified(stars, sketches, sets, percent), "links")

    apart = _apart(crowd, components(links), sets, percent)
    links = links.union(stored(_verified(apart, sketches, sets, percent), "links"))
    roots = components(links)
    rooted = classes.join(roots.withColumnRenamed("id", "class"), "class", "left").select("same1", "same2", F.coalesce("root", "class").alias("root"))
    members = rooted.join(classes.select(F.col("class").alias("root"), F.col("first").alias("smallest")), "root").drop("root")
    return signed.join(members, ["same1", "same2"], "left").select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
    )


def _apart(crowd: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band but not yet a component and may still be linked.

    In each band the largest component is compared only with the rest. A bit in
    which two parities differ stands for a run that only one set has, so their
    number bounds the similarity from above and no link is lost.
    """
    labelled = crowd.select("band", "id").join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    parts = labelled.groupBy("band", "root").agg(F.count("*").alias("n"))
    split = parts.groupBy("band").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    bits = sets.select("id", F.size("runs").alias("n"), *[F.col("parity")[k].alias(f"p{k}") for k in range(PARITY)])
    rows = stored(labelled.join(split.select("band", F.col("main.root").alias("main")), "band").join(bits, "id"), "open-bands")
    differ = " + ".join(f"bit_count(x.p{k} ^ y.p{k})" for k in range(PARITY))
    possible = F.expr(
        "x.band = y.band AND x.root <> y.root AND (y.root = y.main OR x.id < y.id)"
        f" AND {100 + percent} * ({differ}) <= {100 - percent} * (x.n + y.n)"
    )
    return rows.where("root <> main").alias("x").join(rows.alias("y"), possible).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` by 4-word runs at 80 %."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
