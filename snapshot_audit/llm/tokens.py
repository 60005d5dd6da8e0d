"""Token files: documents as Huffman-coded token ids, in ascending order of their ids.

File layout, all numbers little-endian unless said otherwise:

* ``TOKH``, number of possible ids (u32), one code length per id (u8);
* blocks: ids in the block, documents that begin in it, checkpoints, 32-bit
  words (4 x u32); then per document its id (i64), whether it has one (u8) and
  its number of ids (i64); the bit offsets of the checkpoints (u32); the codes
  (big-endian u32).

Every block decodes alone, from any checkpoint on. A document of any length may
run through several blocks. The manifest, a table with one row per file, names
the files that belong to the result: files of task attempts that failed are not
in it.
"""

from __future__ import annotations

import os
import sys
import types
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.huffman import Codebook, code_lengths
from snapshot_audit.llm.storage import new_folder, open_input, open_output, stored
from snapshot_audit.llm.words import pieces

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers between batches.
MEMORY_WORDS = 1_000_000


def _encoder(tokenizer_file: str):
    """A function from texts to their ids and each text's number of ids.

    Token boundaries never span white space in a tokenizer that drops it, so
    each different word is encoded once and its ids are copied. A worker
    process keeps the words it knows for its next tasks.
    """
    import pyarrow.compute as pc
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    known = sys.modules.setdefault("_known_words", types.ModuleType("_known_words")).__dict__
    if known.get("path") != path:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known.update(path=path, tokenizer=Tokenizer.from_file(path), words=pa.array([], pa.large_string()), ends=np.zeros(1, np.int64), ids=np.zeros(0, np.uint16))

    def learn(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        coded = known["tokenizer"].encode(words.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        if max(coded.ids, default=0) >= 1 << 16:
            raise ValueError(f"{path} has ids of more than 16 bits")
        return np.array(coded.ids, np.uint16), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        at = pc.index_in(words.dictionary, value_set=known["words"])
        is_new = pc.is_null(at).to_numpy(zero_copy_only=False)
        new = words.dictionary.filter(pc.is_null(at))
        ids, sizes = learn(new)
        ends = np.concatenate([known["ends"], known["ends"][-1] + np.cumsum(sizes)])
        all_ids = np.concatenate([known["ids"], ids])
        all_words = pa.concat_arrays([known["words"], new.cast(pa.large_string())])
        at = np.where(is_new, len(known["words"]) + np.cumsum(is_new) - 1, pc.fill_null(at, 0).to_numpy(zero_copy_only=False))
        begin, size = ends[at], np.diff(ends)[at]
        if len(all_words) <= MEMORY_WORDS:
            known.update(words=all_words, ends=ends, ids=all_ids)
        codes = words.indices.to_numpy()
        n = size[codes]
        upto = np.concatenate([[0], np.cumsum(n)])
        out = all_ids[np.repeat(begin[codes] - upto[:-1], n) + np.arange(upto[-1])]
        return out, np.diff(upto[split.offsets.to_numpy() - split.offsets[0].as_py()])

    return encode


def token_ids(docs: DataFrame, tokenizer_file: str = TOKENIZER, end_id: int = END_ID, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids) of every row: the text's ids and ``end_id``, as little-endian unsigned 16-bit integers.

    Null and empty texts have the end id alone. ``tokenizer_file`` is a path, or
    a name in the folder that TOKENIZER_DIR names on each machine.
    """

    def run(batches):
        encode = _encoder(tokenizer_file)
        for whole in batches:
            for batch in pieces(whole, "text", size=1 << 24):
                ids, sizes = encode(batch.column("text"))
                ends = np.cumsum(sizes)
                data = np.insert(ids, ends, np.uint16(end_id)).astype("<u2")
                offsets = np.concatenate([[0], 2 * (ends + np.arange(1, len(ends) + 1))]).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "ids"])

    return docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(run, "id bigint, ids binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; its length is the largest id plus one, whatever the corpus's size."""

    def run(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = batch.column("ids").cast(pa.large_binary())
            ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
            if len(ids) and ends[-1] > ends[0]:
                total += np.bincount(np.frombuffer(ids.buffers()[2], "u1")[ends[0] : ends[-1]].view("<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    rows = tokens.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["token"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["token"]] = r["n"]
    return counts


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write (id, ids) rows as token files into ``folder``; return the manifest (part, file, n_docs, n_ids).

    Rows are ordered by id, rows without id first; copies of an id follow each
    other. Files are numbered by ``part`` in that order.
    """
    lengths = code_lengths(id_counts(tokens))

    def run(batches):
        from pyspark import TaskContext

        book, part = Codebook(lengths), TaskContext.get().partitionId()
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok"
        waiting, size, heads, n_docs, n_ids, out = [], 0, [], 0, 0, None

        def flush(upto: int):
            nonlocal waiting, size, heads
            data = np.concatenate(waiting)
            words, marks = book.encode(data[:upto])
            ids = np.array([h[0] or 0 for h in heads], "<i8"), np.array([h[0] is not None for h in heads], "u1"), np.array([h[1] for h in heads], "<i8")
            out.write(np.array([upto, len(heads), len(marks), len(words)], "<u4").tobytes())
            out.write(b"".join(x.tobytes() for x in (*ids, marks.astype("<u4"), words)))
            waiting, size, heads = [data[upto:]], size - upto, []

        for batch in batches:
            for key, value in zip(batch.column("id").to_pylist(), batch.column("ids"), strict=True):
                if out is None:
                    out = open_output(uri)
                    out.write(b"TOKH" + np.array([len(lengths)], "<u4").tobytes() + lengths.tobytes())
                ids = np.frombuffer(value.as_buffer(), "<u2")
                heads.append((key, len(ids)))
                n_docs, n_ids = n_docs + 1, n_ids + len(ids)
                while len(ids):
                    taken = ids[: BLOCK_IDS - size]
                    waiting.append(taken)
                    size, ids = size + len(taken), ids[len(taken) :]
                    if size == BLOCK_IDS:
                        flush(BLOCK_IDS)
        if out is not None:
            if size:
                flush(size)
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [uri], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    manifest = ordered.mapInArrow(run, "part bigint, file string, n_docs bigint, n_ids bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return tokens.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_blocks(uri: str):
    """Blocks of a token file: (ids, document ids or None, their numbers of ids)."""
    with open_input(uri) as file:
        if file.read(4) != b"TOKH":
            raise ValueError(f"{uri} is no token file")
        array = lambda kind, n: np.frombuffer(file.read(np.dtype(kind).itemsize * n), kind)
        book = Codebook(array("u1", int(array("<u4", 1)[0])))
        while len(head := file.read(16)):
            n, docs, marks, words = (int(x) for x in np.frombuffer(head, "<u4"))
            keys, known, sizes = array("<i8", docs), array("u1", docs), array("<i8", docs)
            checkpoints = array("<u4", marks)
            yield book.decode(array(">u4", words), checkpoints, n), [k if y else None for k, y in zip(keys.tolist(), known, strict=True)], sizes.tolist()


def read_token_index(manifest: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, file) of every document, decoded from the files of ``manifest``.

    start counts the ids of all documents before it; the checksum is that of
    all its ids as little-endian unsigned 32-bit integers; file is the URI of the
    token file that holds it.
    """

    def run(batches):
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                open_docs, rows = [], []  # of each: id, start, size, ids still to come, checksum
                for ids, keys, sizes in read_blocks(uri):
                    for key, size in zip(keys, sizes, strict=True):
                        open_docs.append([key, start, size, size, 0])
                        start += size
                    data, at = memoryview(ids.astype("<u4")).cast("B"), 0
                    for doc in open_docs:
                        here = min(doc[3], len(ids) - at)
                        doc[4] = zlib.crc32(data[4 * at : 4 * (at + here)], doc[4])
                        doc[3], at = doc[3] - here, at + here
                    rows += [d for d in open_docs if not d[3]]
                    open_docs = [d for d in open_docs if d[3]]
                    if len(rows) > 10000:
                        yield table(rows, uri)
                        rows = []
                yield table(rows, uri)

    def table(rows, uri):
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1, 2, 4)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([uri] * len(rows), pa.string())], ["id", "start", "n_tokens", "ids_crc32", "file"])

    # One row per file, so the running sum is small at any size of the corpus.
    placed = manifest.selectExpr("file", "sum(n_ids) OVER (ORDER BY part) - n_ids AS start")
    files = max(1, manifest.count())
    return placed.repartition(files).mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string")


def tokenize_to_files(docs: DataFrame, folder: str, tokenizer_file: str = TOKENIZER) -> DataFrame:
    """Encode all ``docs`` (doc_id, text) into token files under ``folder``; return the manifest."""
    return write_token_files(stored(token_ids(docs, tokenizer_file), "tokens"), folder)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and describe them from what the files say."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_index(tokenize_to_files(docs, new_folder(spark, "token-files"))).withColumnRenamed("id", "doc_id")
