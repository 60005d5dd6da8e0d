"""Find benchmark passages in documents, also where single words were changed.

Spaced seeds are fixed masks over neighbouring words that ignore some
positions. A substitution under an ignored position leaves the seed's hash as it
is. The three masks are chosen so that every window of 15 words with up to 3
substitutions anywhere is hit by one of them. Where a document and a benchmark
item share a seed, their words are laid side by side and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import stored
from snapshot_audit.llm.words import mix, pieces, word_hashes

MASKS = ("1111011", "11001000111", "10101100011")
WINDOW, PERCENT = 15, 80
#: Bits of the filter through which documents' seeds go first; its size is fixed.
FILTER_BITS = 24


def seeds(words: np.ndarray, begins: np.ndarray):
    """For each mask, the hash at every word and whether the mask ends within that word's text."""
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(max(map(len, MASKS)), np.uint64)])
    for number, mask in enumerate(MASKS):
        total = np.full(len(words), number + 1, np.uint64)
        for j, used in enumerate(mask):
            if used == "1":
                total += padded[j : j + len(words)] * np.uint64(2 * 0x9E3779B97F4A7C15 * (j + 1) + 1 & 2**64 - 1)
        yield mix(total), left >= len(mask)


def _seeded(known: np.ndarray | None):
    """Rows (id, words, keys, places) of texts with seeds, or with seeds in the filter ``known``."""

    def run(batches):
        for whole in batches:
            for batch in pieces(whole, "text"):
                words, begins = word_hashes(batch.column("text"), "alphanumeric")
                found = []
                for keys, inside in seeds(words, begins):
                    if known is not None:
                        low = np.uint64(2**FILTER_BITS - 1)
                        inside = inside & known[keys & low]
                        inside[inside] = known[(keys[inside] >> np.uint64(32)) & low]
                    at = np.flatnonzero(inside)
                    found.append((at, keys[at]))
                at = np.concatenate([f[0] for f in found])
                keys = np.concatenate([f[1] for f in found]).view(np.int64)
                order = np.argsort(at, kind="stable")
                ends = np.searchsorted(at[order], begins)
                rows = [i for i in range(batch.num_rows) if ends[i + 1] > ends[i]]
                cut = lambda a, e: pa.array([a[e[i] : e[i + 1]] for i in rows], pa.list_(pa.int64()))
                places = at[order] - np.repeat(begins[:-1], np.diff(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), cut(words.view(np.int64), begins), cut(keys[order], ends), cut(places, ends)],
                    ["id", "words", "keys", "places"],
                )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words) of every document that holds an item or a part of it.

    A part counts from 15 words in a row of which 80 % are the item's, at their
    places; matched_words is the best such window's count. Words are runs of
    letters and digits, A-Z as a-z. Items of 7 to 14 words must be there whole,
    80 % of their words unchanged, and share a seed; shorter, empty and null ones
    prove nothing and are skipped. Rows without doc_id are reported with null.
    """
    schema = "id bigint, words array<bigint>, keys array<bigint>, places array<bigint>"
    text = lambda df, id: df.select(F.col(id).cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    items = stored(text(benchmark, "item_id").mapInArrow(_seeded(None), schema).withColumn("row", F.monotonically_increasing_id()), "items")
    hits = lambda df: df.select("row", F.explode(F.arrays_zip("keys", "places")).alias("s")).select("row", F.col("s.keys").alias("key"), F.col("s.places").alias("at"))
    item_seeds = hits(items).withColumnRenamed("row", "item").withColumnRenamed("at", "item_at")
    low = (1 << FILTER_BITS) - 1
    slots = item_seeds.select(F.explode(F.array(F.col("key").bitwiseAND(low), F.shiftrightunsigned("key", 32).bitwiseAND(low))).alias("slot"))
    known = np.zeros(1 << FILTER_BITS, bool)
    bits = slots.groupBy(F.shiftright("slot", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    for row in bits.collect():
        part = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        known[row["part"] << 15 : (row["part"] + 1) << 15] = part
    packed = np.packbits(known)

    def marked(batches):
        yield from _seeded(np.unpackbits(packed).astype(bool))(batches)

    found = stored(text(docs, "doc_id").mapInArrow(marked, schema).withColumn("row", F.monotonically_increasing_id()), "hits")
    sides = hits(found).join(item_seeds, "key").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    @F.pandas_udf("int")
    def best_window(a, b, size):
        import pandas as pd

        out = []
        for x, y, n in zip(a, b, size, strict=True):
            n, upto = min(WINDOW, n), np.concatenate([[0], np.cumsum(np.asarray(x) == np.asarray(y))])
            best = int((upto[n:] - upto[:-n]).max()) if len(upto) > n else 0
            out.append(best if 100 * best >= PERCENT * n else 0)
        return pd.Series(out, dtype="int32")

    doc_words = found.select("row", F.col("id").alias("doc_id"), F.col("words").alias("doc_words"))
    item_words = items.select(F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("words").alias("item_words"))
    first, item_first = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("doc_words") - first, F.size("item_words") - item_first).cast("int")
    laid = (
        sides.join(item_words, "item")
        .join(doc_words, "row")
        .select(
            "doc_id", "item_id", F.size("item_words").alias("item_words"),
            F.slice("doc_words", first.cast("int") + 1, length).alias("a"), F.slice("item_words", item_first.cast("int") + 1, length).alias("b"),
        )
    )
    matched = laid.withColumn("matched_words", best_window("a", "b", "item_words")).where("matched_words > 0")
    return matched.groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, with the items they hold."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
