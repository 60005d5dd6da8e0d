"""Where the tokens of two tokenizers cover the same bytes of a text.

Both token sequences are laid over the text's bytes and sorted together by
start. A group ends where the next start reaches the largest end so far; within
a group, tokens are linked whose bytes overlap. Each different run of a batch is
aligned once and its result used wherever the run occurs. How many documents
hold a link is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.chunks import expanded, new_chunks, packed, unpacked
from snapshot_audit.llm.storage import stored
from snapshot_audit.llm.units import batch_encoder, cut_runs
from snapshot_audit.llm.words import flat, pieces

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 23
#: Runs that are encoded at once.
CALL_RUNS = 1 << 15


def byte_token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Such a vocabulary writes a printable Latin-1 character for its own byte, and
    the characters from U+0100 on for the other bytes in ascending order.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shown = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(value[c] for c in token)
    return tokens


def piece_token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of every piece: its text with U+2581 as a space, or the byte that <0xHH> names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file))
    ids = range(model.get_piece_size())
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, model.id_to_piece(list(ids)), strict=True)]


def coalesce(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all intervals, those of ``a`` numbered first, and the group of each in that order.

    ``a`` and ``b`` are (starts, ends). Groups touch but don't overlap. Within a
    group, intervals of ``a`` come first.
    """
    starts, ends = (np.concatenate(x) for x in zip(a, b, strict=True))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])[: len(order)])
    side = np.arange(len(order)) >= len(a[0])
    order = np.lexsort((starts, side, group))
    return order, group[order]


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an interval of ``a`` and one of ``b`` that share a byte; each side is sorted and without gaps."""
    low = np.searchsorted(b[1], a[0], "right")
    n = np.searchsorted(b[0], a[1], "left") - low
    return np.repeat(np.arange(len(n)), n), expanded(low, n)


class RunAligner:
    """Aligns a list of runs, each beginning with a space."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        self.sides = [
            (batch_encoder(byte_tokenizer, specials=False), byte_token_bytes(byte_tokenizer), 0),
            (batch_encoder(piece_tokenizer), piece_token_bytes(piece_tokenizer), 1),
        ]

    def tokens(self, runs: list[str]):
        """Per side: ids of all runs, ids per run; and the runs whose tokens spell them on both sides."""
        found, right = [], np.ones(len(runs), bool)
        for encode, spelled, skipped in self.sides:
            # The piece model puts the leading space there by itself.
            ids = [t if skipped else t.ids for at in range(0, len(runs), CALL_RUNS) for t in encode([r[skipped:] for r in runs[at : at + CALL_RUNS]])]
            right &= [b"".join([spelled[i] for i in own]) == run.encode() for own, run in zip(ids, runs, strict=True)]
            found.append(ids)
        return found, right

    def align(self, runs: list[str]) -> dict[str, np.ndarray]:
        """Numbers of tokens, groups and links per run, its groups as text, and its links (a, b) in order."""
        found, right = self.tokens(runs)
        sides, counts, owners, ids = [], [], [], []
        for side, (_, spelled, _) in zip(found, self.sides, strict=True):
            side = [own if ok else [] for own, ok in zip(side, right.tolist(), strict=True)]
            n = np.fromiter(map(len, side), np.int64, len(side))
            flat_ids = np.fromiter((i for own in side for i in own), np.int64, int(n.sum()))
            ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))[flat_ids])
            sides.append((np.concatenate([[0], ends[:-1]])[: len(ends)], ends))
            counts.append(n), ids.append(flat_ids), owners.append(np.repeat(np.arange(len(runs)), n))
        order, group = coalesce(*sides)
        owner, is_b = np.concatenate(owners)[order], order >= len(ids[0])
        new = np.concatenate([group[1:] != group[:-1], [True]])[: len(group)]
        turn = np.concatenate([is_b[1:] != is_b[:-1], [True]])[: len(group)]
        marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(np.where(new, 2, turn.astype(int))))
        written = pc.binary_join_element_wise(pc.cast(pa.array(np.concatenate(ids)[order]), pa.large_string()), marks, pa.scalar("", pa.large_string()))
        data, offsets = flat(written)
        bounds = offsets[np.searchsorted(owner, np.arange(len(runs) + 1))]
        a, b = overlaps(*sides)
        return {
            "right": right,
            "n_a": counts[0],
            "n_b": counts[1],
            "n_groups": np.bincount(owner[new], minlength=len(runs)),
            "n_links": np.bincount(owners[0][a], minlength=len(runs)),
            "groups": pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))),
            "links": (ids[0][a], ids[1][b]),
        }


_REPORT = pa.struct([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
#: docs: results per document; runs, sizes: run codes of all documents and how many each has; links, link_sizes: link
#: codes of all runs and how many each has; a, b, n: the chunk's different links and how many of its documents hold each.
_CHUNK = pa.schema(
    [("chunk", pa.int64()), ("docs", pa.list_(_REPORT)), *((c, pa.binary()) for c in ("runs", "sizes", "links", "link_sizes")), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]
)
_CHUNK_TYPES = (
    "chunk bigint, docs array<struct<id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>,"
    " runs binary, sizes binary, links binary, link_sizes binary, a array<int>, b array<int>, n array<int>"
)


def _aligned_chunk(batch: pa.RecordBatch, aligner: RunAligner, chunk: int) -> pa.RecordBatch:
    texts = batch.column("text").fill_null("").cast(pa.large_string())
    filled = pc.greater(pc.binary_length(texts), 0)
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    coded, begins = cut_runs(pc.if_else(filled, pc.binary_join_element_wise(space, texts, nothing), nothing))
    codes, sizes = coded.indices.to_numpy(), np.diff(begins)
    found = aligner.align(coded.dictionary.to_pylist())
    # A text with a run that a tokenizer changes has no tokens at all.
    wrong = np.concatenate([[0], np.cumsum(~found["right"][codes])])
    good = np.diff(wrong[begins]) == 0
    codes, sizes = codes[np.repeat(good, sizes)], np.where(good, sizes, 0)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    total = {k: np.diff(np.concatenate([[0], np.cumsum(found[k][codes])])[begins]) for k in ("n_a", "n_b", "n_groups", "n_links")}
    data, offsets = flat(found["groups"].take(pa.array(codes)))
    data, bounds = memoryview(data), offsets[begins].tolist()
    digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]
    reports = pa.StructArray.from_arrays([batch.column("id"), *map(pa.array, total.values()), pa.array(digests, pa.string())], fields=list(_REPORT))

    pairs, links = np.unique((found["links"][0] << 32) | found["links"][1], return_inverse=True)
    per_run = found["n_links"]
    runs, width = len(per_run), len(pairs)
    held = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(runs, 1) + codes)
    run = held % max(runs, 1)
    held = np.unique(np.repeat(held // max(runs, 1), per_run[run]) * max(width, 1) + links[expanded((np.cumsum(per_run) - per_run)[run], per_run[run])])
    n = np.bincount(held % max(width, 1), minlength=width)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([chunk]), pa.ListArray.from_arrays(pa.array([0, len(reports)], pa.int32()), reports),
            *(pa.array([packed(x)]) for x in (codes, sizes, links, per_run)),
            *(pa.ListArray.from_arrays(pa.array([0, width], pa.int32()), pa.array(x.astype(np.int32))) for x in (pairs >> 32, pairs & 0xFFFFFFFF, n)),
        ],
        schema=_CHUNK,
    )


def _with_counts(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The chunk's documents with the corpus-wide counts of their links summed up."""
    runs, sizes, links, per_run = (unpacked(chunk.column(c)[0].as_py()) for c in ("runs", "sizes", "links", "link_sizes"))
    reports = chunk.column("docs").combine_chunks().flatten()
    columns = {f.name: reports.field(i) for i, f in enumerate(_REPORT)}
    code = counts.column("code").to_numpy()
    for name, source in (("n_best", "best"), ("count_sum", "n")):
        value = np.zeros(len(code), np.int64)
        value[code] = counts.column(source).to_numpy()
        of_run = np.diff(np.concatenate([[0], np.cumsum(value[links])])[np.concatenate([[0], np.cumsum(per_run)])])
        columns[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(of_run[runs])])[np.concatenate([[0], np.cumsum(sizes)])]))
    return pa.table(columns)


def align_tokens(docs: DataFrame, byte_tokenizer: str = BYTE_TOKENIZER, piece_tokenizer: str = PIECE_TOKENIZER, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: how the tokens of both tokenizers line up on a space and its text.

    n_a, n_b, n_groups and n_links count tokens, groups and overlapping pairs;
    n_best counts the links that no other link of their first token beats in
    documents corpus-wide, and count_sum adds up those documents over all links.
    groups_sha256 is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest. Rows with null or repeated ids count as documents
    of their own.
    """

    def run(batches):
        aligner, chunks = RunAligner(byte_tokenizer, piece_tokenizer), new_chunks()
        for whole in batches:
            for batch in pieces(whole, "text", CHUNK_BYTES, whole.num_rows):
                yield _aligned_chunk(batch, aligner, next(chunks))

    texts = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    chunks = stored(texts.mapInArrow(run, _CHUNK_TYPES), "alignments")
    own = chunks.select(F.col("chunk").alias("asking"), F.posexplode(F.arrays_zip("a", "b", "n")).alias("code", "link")).select("asking", "code", "link.*")
    counts = stored(own.groupBy("a", "b").agg(F.sum("n").cast("bigint").alias("n")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("top"))
    known = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("top")).cast("int").alias("best"))
    # Both sides grow with the corpus, so neither is broadcast.
    marks = own.select("asking", "code", "a", "b").join(known.hint("merge"), ["a", "b"]).select("asking", "code", "n", "best")
    kept = chunks.select("chunk", "docs", "runs", "sizes", "links", "link_sizes")
    found = kept.groupBy("chunk").cogroup(marks.groupBy("asking")).applyInArrow(
        _with_counts, "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return found.withColumnRenamed("id", id)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer on all ``documents``."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
