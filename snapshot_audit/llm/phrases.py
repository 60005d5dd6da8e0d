"""Phrases whose words occur together more often than their parts suggest.

Set-oriented mining: the occurrences of all frequent phrases of one length are
kept as a relation sorted by position. Joining it with itself at the next
position gives the occurrences of phrases that are one word longer; these are
counted over the corpus, and only occurrences of frequent ones go on. Positions
skip a number between pieces, so no phrase crosses a punctuation mark.

The relation stays in chunks of documents. A chunk sends each of its different
phrases once, packed and dealt out by hash, to where they are counted over the
corpus, and gets back the numbers of those that are frequent. No row holds more
than a small part of a chunk, so that memory does not depend on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.llm.chunks import new_chunks, packed, unpacked
from snapshot_audit.llm.storage import stored
from snapshot_audit.llm.words import flat, mix, pieces, word_hashes

CHUNK_BYTES = 1 << 22
#: Text whose phrases are counted together, and the least number of such slices.
SLICE_BYTES, LEAST_SLICES = 1 << 25, 32
#: Positions of a chunk that are stored as one value.
PART = 1 << 17
#: Bytes that end a piece of text, and bytes that part words within it.
STOPS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Tasks that rank the phrases of one language before the best of all are ranked.
RANKERS = 64

#: A part of a chunk's positions, its phrases that belong to a slice, or its number of words in a language.
_SENT = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("codes", pa.binary()), ("slice", pa.int32()), ("left", pa.binary()), ("right", pa.binary()), ("n", pa.binary()), ("lang", pa.string()), ("total", pa.int64())])
_SENT_TYPES = "chunk bigint, part int, codes binary, slice int, left binary, right binary, n binary, lang string, total bigint"
#: The numbers of the phrases that a chunk sent to a slice, 0 for rare ones, or a frequent phrase.
_KNOWN = pa.schema([("chunk", pa.int64()), ("slice", pa.int32()), ("numbers", pa.binary()), ("phrase", pa.int64()), ("word", pa.string()), ("head", pa.int64()), ("tail", pa.int64()), ("f", pa.int64())])
_KNOWN_TYPES = "chunk bigint, slice int, numbers binary, phrase bigint, word string, head bigint, tail bigint, f bigint"


def _occurrences(batch: pa.RecordBatch, chunk: int, slices: int) -> pa.Table:
    """Positions and codes of all words of a batch; a code stands for a word of a language."""
    data, offsets = flat(batch.column("text"))
    kind = np.zeros(256, np.int8)
    kind[list(STOPS)], kind[list(GAPS)] = 2, 1
    kinds = kind[data]
    inside = kinds == 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = inside[heads]
    first = np.flatnonzero(start)
    stops = np.concatenate([[0], np.cumsum(kinds == 2)])
    text = np.searchsorted(offsets, first, "right") - 1
    # A new piece or text moves all later positions on by one.
    piece = stops[first] + text
    at = np.arange(len(first)) + np.cumsum(np.concatenate([[0], piece[1:] != piece[:-1]])[: len(first)])

    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    bounds = np.append(np.concatenate([[0], np.cumsum(inside)])[first], inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(lower[data[inside]])).dictionary_encode()
    langs = batch.column("lang").fill_null("und").dictionary_encode()
    several = max(1, len(langs.dictionary))
    keys, codes, n = np.unique(words.indices.to_numpy().astype(np.int64) * several + langs.indices.to_numpy()[text], return_inverse=True, return_counts=True)
    word, lang = words.dictionary.take(pa.array(keys // several)), langs.dictionary.take(pa.array(keys % several))
    # A word has no blanks, so the first one ends it. Sorted texts compress better.
    named = pc.binary_join_element_wise(word, lang.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    order = pc.sort_indices(named).to_numpy().astype(np.int64)
    named, hashes = named.take(pa.array(order)), word_hashes(word)[0][order]

    def texts(own: np.ndarray) -> tuple[bytes, bytes]:
        data, offsets = flat(named.take(pa.array(own)))
        return packed(np.diff(offsets)), pa.compress(data.tobytes(), "zstd", asbytes=True)

    totals = np.bincount(keys % several, n, several).astype(np.int64)
    rows = [{"chunk": chunk, "lang": name, "total": int(total)} for name, total in zip(langs.dictionary.to_pylist(), totals) if total]
    return _sent(chunk, at, _places(order)[codes], hashes, n[order], slices, texts, rows)


def _places(order: np.ndarray) -> np.ndarray:
    """Where each index stands in ``order``."""
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def _sent(chunk: int, at: np.ndarray, codes: np.ndarray, hashes: np.ndarray, n: np.ndarray, slices: int, key, rows: list[dict]) -> pa.Table:
    """``rows``, the codes at all positions of a chunk, 0 for none, and what each slice must know of its phrases.

    Codes number the phrases from 1 in the order in which they are sent.
    """
    where = (hashes % np.uint64(slices)).astype(np.int64)
    order = np.argsort(where, kind="stable")
    placed = np.zeros(at[-1] + 1 if len(at) else 0, np.int64)
    placed[at] = _places(order)[codes] + 1
    rows += [{"chunk": chunk, "part": i // PART, "codes": packed(placed[i : i + PART])} for i in range(0, len(placed), PART)]
    bounds = np.searchsorted(where[order], np.arange(slices + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[k] : bounds[k + 1]]
        left, right = key(own)
        rows.append({"chunk": chunk, "slice": int(k), "left": left, "right": right, "n": packed(n[own])})
    return pa.Table.from_pylist(rows, schema=_SENT)


def _joined(values: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *(unpacked(v.as_py()) for v in values)])


def _longer(chunk: pa.Table, known: pa.Table, slices: int) -> pa.Table:
    """Occurrences of phrases one word longer: two frequent ones at neighbouring positions."""
    if not len(chunk):
        return _SENT.empty_table()
    numbers = np.append(0, _joined(known.sort_by("slice").column("numbers"))).astype(np.int64)
    phrases = numbers[_joined(chunk.sort_by("part").column("codes"))]
    at = np.flatnonzero((phrases[:-1] > 0) & (phrases[1:] > 0))
    keys, codes, n = np.unique(phrases[at] << 32 | phrases[at + 1], return_inverse=True, return_counts=True)

    def pairs(own: np.ndarray) -> tuple[bytes, bytes]:
        return packed(np.diff(keys[own] >> 32, prepend=0)), packed(keys[own] & 0xFFFFFFFF)

    return _sent(chunk.column("chunk")[0].as_py(), at, codes, mix(keys.astype(np.uint64)), n, slices, pairs, [])


def _frequent(sent: pa.Table, slices: int, min_count: int, words: bool) -> pa.Table:
    """The frequent phrases of a slice, numbered, and the answers to all chunks that sent some."""
    n = [unpacked(v.as_py()) for v in sent.column("n")]
    left, right = ([v.as_py() for v in sent.column(c)] for c in ("left", "right"))
    if words:
        sizes = [unpacked(v) for v in left]
        data = b"".join(pa.decompress(v, int(size.sum()), "zstd", asbytes=True) for v, size in zip(right, sizes))
        offsets = np.append(0, np.cumsum(np.concatenate(sizes), dtype=np.int64))
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        different, codes = texts.dictionary, texts.indices.to_numpy()
    else:
        heads = np.concatenate([np.cumsum(unpacked(v), dtype=np.int64) for v in left])
        different, codes = np.unique(heads << 32 | np.concatenate([unpacked(v) for v in right]), return_inverse=True)
    f = np.bincount(codes, np.concatenate(n), len(different)).astype(np.int64)
    often = np.flatnonzero(f >= min_count)
    # The most frequent phrases get the smallest numbers, which compress best.
    often = often[np.argsort(-f[often], kind="stable")]
    own = np.arange(len(often)) * slices + sent.column("slice")[0].as_py() + 1
    numbers = np.zeros(len(different), np.int64)
    numbers[often] = own
    found = {"phrase": own, "f": f[often]}
    found |= {"word": different.take(pa.array(often)).cast(pa.string())} if words else {"head": different[often] >> 32, "tail": different[often] & 0xFFFFFFFF}
    answers = np.split(numbers[codes], np.cumsum([len(x) for x in n])[:-1])
    back = {"chunk": sent.column("chunk"), "slice": sent.column("slice"), "numbers": pa.array([packed(x) for x in answers], pa.binary())}
    return pa.concat_tables([_table(found), _table(back)])


def _table(columns: dict) -> pa.Table:
    """Columns of _KNOWN; those not given are null."""
    rows = len(next(iter(columns.values())))
    return pa.table([columns[f.name] if f.name in columns else pa.nulls(rows, f.type) for f in _KNOWN], schema=_KNOWN)


def _counted(relation: DataFrame, slices: int, min_count: int, name: str, words: bool = False) -> DataFrame:
    """Frequent phrases of a relation, and the answers to its chunks."""
    sent = relation.where("slice IS NOT NULL").select("chunk", "slice", "left", "right", "n")
    return stored(sent.groupBy("slice").applyInArrow(lambda rows: _frequent(rows, slices, min_count, words), _KNOWN_TYPES), name)


def frequent_phrases(docs: DataFrame, max_words: int = 4, min_count: int = 30, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(lang, n), the words of each language, and (lang, phrase, words, f, cuts, inside) of its frequent phrases.

    Phrases have up to ``max_words`` words and occur ``min_count`` times or more,
    overlaps included. cuts holds (l, r) for each cut of the phrase, f of both
    parts, and inside the largest f of a longer phrase that contains it, if any
    is frequent. Null texts are empty; null languages are ``und``.
    """

    texts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    slices = max(LEAST_SLICES, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES)

    def run(batches):
        chunks = new_chunks()
        for whole in batches:
            for batch in pieces(whole, "text", CHUNK_BYTES, whole.num_rows):
                yield from _occurrences(batch, next(chunks), slices).to_batches()

    relation = stored(texts.mapInArrow(run, _SENT_TYPES), "words")
    totals = relation.where("lang IS NOT NULL").groupBy("lang").agg(F.sum("total").alias("n"))
    counted = _counted(relation, slices, min_count, "frequent-words", words=True)
    word = F.substring_index("word", " ", 1)
    words = counted.where("phrase IS NOT NULL").select("phrase", F.expr("substring(word, instr(word, ' ') + 1)").alias("lang"), word.alias("words"), "f")
    # Per phrase: f of its first k words and of its last k words, for every k up to its length.
    known = [words.select("*", F.array("f").alias("firsts"), F.array("f").alias("lasts"))]
    for length in range(2, max_words + 1):
        placed = relation.where("part IS NOT NULL").select("chunk", "part", "codes").groupBy("chunk")
        answers = counted.where("chunk IS NOT NULL").select("chunk", "slice", "numbers").groupBy("chunk")
        relation = stored(placed.cogroup(answers).applyInArrow(lambda own, back: _longer(own, back, slices), _SENT_TYPES), f"phrases-of-{length}")
        counted = _counted(relation, slices, min_count, f"frequent-{length}")
        pairs = counted.where("phrase IS NOT NULL").select("phrase", "head", "tail", "f")
        parts = known[-1]
        head = parts.select(F.col("phrase").alias("head"), "lang", F.col("words").alias("start"), "firsts")
        tail = parts.select(F.col("phrase").alias("tail"), F.substring_index("words", " ", -1).alias("end"), "lasts")
        longer = pairs.join(head.hint("merge"), "head").join(tail.hint("merge"), "tail")
        own = F.array("f")
        longer = longer.select(
            "phrase", "lang", F.concat_ws(" ", "start", "end").alias("words"), "f", F.concat("firsts", own).alias("firsts"), F.concat("lasts", own).alias("lasts"), "head", "tail"
        )
        known.append(stored(longer, f"texts-of-{length}"))

    cuts = F.expr("transform(sequence(1, size(firsts) - 1), k -> named_struct('l', firsts[k - 1], 'r', lasts[size(lasts) - k - 1]))")
    found = []
    for length, phrases in enumerate(known[1:], 2):
        # A phrase one word longer is at least as frequent as any longer one around it.
        around = known[length] if length < max_words else phrases.limit(0)
        inside = around.select(F.explode(F.array("head", "tail")).alias("phrase"), F.col("f").alias("inside")).groupBy("phrase").agg(F.max("inside").alias("inside"))
        found.append(phrases.join(inside.hint("merge"), "phrase", "left").select("lang", F.col("words").alias("phrase"), F.lit(length).alias("words"), "f", cuts.alias("cuts"), "inside"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return totals, phrases


def cohesion(f: Column, cut: Column) -> Column:
    """Millionths of twice the phrase's count over those of its parts, rounded down; exact for counts of any size."""
    whole = f.cast("decimal(20,0)") * F.lit(2000000).cast("decimal(7,0)")
    return F.call_function("div", whole, cut["l"].cast("decimal(20,0)") + cut["r"].cast("decimal(20,0)"))


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 4, min_count: int = 30, absorbed: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """Each language's ``top`` phrases: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times and scores by its weakest cut, whose parts occur
    ``l`` and ``r`` times; of equal cuts the first counts. Phrases are left out
    that occur in ``absorbed`` % of cases or more within one longer frequent
    phrase. Ties are ranked by count, then by the phrase's bytes.
    """
    totals, phrases = frequent_phrases(docs, max_words, min_count, lang, text)
    own = phrases.where(F.col("inside").isNull() | (F.col("inside").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * absorbed))
    scored = F.transform("cuts", lambda cut, k: F.struct(cohesion(F.col("f"), cut).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))
    rated = own.select("lang", "phrase", F.col("f").alias("a"), F.array_min(scored).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = "ORDER BY score DESC, a DESC, phrase"
    # One language may hold most phrases, so parts of it are ranked first.
    first = rated.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {RANKERS}) {order})")).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.expr(f"CAST(row_number() OVER (PARTITION BY lang {order}) AS BIGINT)")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
