"""Token counts and alignments of made-up texts against the tokenizers' own output for whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from snapshot_audit.llm import alignment, counts
from snapshot_audit.llm.units import batch_encoder

SCHEMA = "doc_id bigint, text string, lang string, id string, n_tokens int"


@pytest.fixture(scope="module")
def texts():
    """Mixed scripts, white space of all kinds, control and special strings; null, empty, repeated and long texts."""
    rng = random.Random(3)
    parts = ["a", "B", "é", "é", "ß", "漢", "字", "1", "23", "'s", ".", "!?", "-", " ", "  ", "\n", "\n\n", "\t", " ", " ", " "]
    parts += ["\u0085", "　", "▁", "\0", "<|endoftext|>", "<s>", "😀", "и", " the", " there", "ing", " token", "ization", "\x1c"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    return [*made, None, "", " ", "  ", "a ", "a  ", "a ", "a ", "word " * 3000, "x" * 20000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_whole_texts(docs, texts, tokenizer):
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in counts.token_counts(docs, tokenizer).collect()}
    whole = map(len, batch_encoder(tokenizer)([t or "" for t in texts]))
    assert found == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, whole, strict=True))}


def test_every_row_is_counted(spark):
    rows = [(None, "two words", None, None, None), (5, "two words", None, None, None), (5, None, None, None, None)]
    found = counts.token_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 9, 2), (5, 9, 2), (5, 0, 0)], key=str)
    empty = spark.createDataFrame([], SCHEMA)
    assert counts.token_counts(empty).count() == 0 and alignment.align_tokens(empty).count() == 0


def aligned(texts):
    """The same results text by text, from sets of end offsets and a comparison of all pairs of tokens nearby."""
    encode = batch_encoder(alignment.BYTE_TOKENIZER, specials=False), batch_encoder(alignment.PIECE_TOKENIZER)
    spelled = alignment.byte_token_bytes(alignment.BYTE_TOKENIZER), alignment.piece_token_bytes(alignment.PIECE_TOKENIZER)
    found = []
    for text in texts:
        full, sides = f" {text or ''}".encode(), []
        for ids, names in ((encode[0]([full.decode()])[0].ids, spelled[0]), (encode[1]([text or ""])[0], spelled[1])):
            end, spans = 0, []
            for i in ids:
                spans.append((end, end := end + len(names[i]), i))
            sides.append(spans if b"".join(names[i] for i in ids) == full else None)
        if not text or None in sides:
            found.append(None)
            continue
        start, groups = 0, []
        for cut in sorted({e for _, e, _ in sides[0]} & {e for _, e, _ in sides[1]}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < cut) for side in sides))
            start = cut
        links = [(i, j) for s, e, i in sides[0] for u, v, j in sides[1] if s < v and u < e]
        found.append((len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held, top = Counter(pair for f in found if f for pair in set(f[3])), Counter()
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [
        (a, b, n, len(links), digest, sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links))
        for a, b, n, links, digest in (f or (0, 0, 0, [], "") for f in found)
    ]


def test_alignment_matches_whole_texts(spark, texts, monkeypatch):
    texts = [t for t in texts if len(t or "") < 10000] + ["word and token " * 150]
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 5000)
    docs = spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs).collect()}
    assert found == dict(enumerate(aligned(texts)))
