"""Phrases of made-up texts against a count of every word sequence in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapshot_audit.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def counted(rows, longest):
    """f of every word sequence and the number of words, both per language."""
    found, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    return found, total


def ranked(rows, top, longest, least):
    f, total = counted(rows, longest)
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    absorbed = {
        (lang, words[i:j])
        for (lang, words), a in frequent.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * a >= 80 * f[lang, words[i:j]]
    }
    out = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in absorbed:
            parts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    place, result = Counter(), set()
    for lang, score, a, words, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            result.add((lang, place[lang], words.decode(), -a, left, right, total[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    """Few different words, so that phrases recur, nest and tie; null, empty and blank texts, one very long one."""
    rng = random.Random(11)
    parts = ["red", "Red", "fox", "runs", "far", "été", "\x1f", ".", "; ", "\n", "\t", "  ", "far red fox", "a a a"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \t ", "...", "fox", texts[0], texts[0], "red fox " * 20000]
    return [(i if i % 9 else None, t, ["en", "de", None][i % 3], "clash", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("top", "longest", "least"), [(2000, 4, 30), (7, 3, 5), (50, 2, 1)])
def test_phrases_match_plain_counts(spark, rows, top, longest, least):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {tuple(r) for r in phrases.collocations(docs, top=top, max_words=longest, min_count=least).collect()}
    assert found == ranked([(r[2], r[1]) for r in rows], top, longest, least)


def test_chunks_do_not_change_phrases(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = set(map(tuple, phrases.collocations(docs).collect()))
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 500)
    assert set(map(tuple, phrases.collocations(docs).collect())) == whole


def test_stored_rows_stay_small(spark, monkeypatch):
    """A text of 60,000 different words is kept in many small rows, not in one."""
    sizes, stored = [], phrases.stored

    def measured(frame, name):
        kept = stored(frame, name)
        sizes.append(kept.select(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] or 0)
        return kept

    monkeypatch.setattr(phrases, "stored", measured)
    text = " ".join(f"word{i}" for i in range(60000))
    docs = spark.createDataFrame([(1, text, "en", "clash", 1)], SCHEMA)
    assert phrases.collocations(docs, min_count=2).count() == 0
    assert len(sizes) > 1 and max(sizes) < 250_000


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**18 - 1, 9 * 10**18, 9 * 10**18 + 7
    row = spark.range(1).select(F.lit(a).alias("f"), F.struct(F.lit(left).alias("l"), F.lit(right).alias("r")).alias("cut"))
    assert row.select(phrases.cohesion(F.col("f"), F.col("cut"))).first()[0] == 2000000 * a // (left + right)
