"""Rows without id, and rows that repeat one, in the operators that decide by document. All texts are made up."""

from __future__ import annotations

import struct
from collections import Counter, defaultdict
from math import log

import pytest
import xxhash
from pyspark.sql import functions as F

from snapshot_audit.llm import lines, mixing, neardup, quality, rules, warc

DOCS = "doc_id bigint, text string"


def test_unique_lines_stay_where_an_id_repeats(spark):
    rows = [(i, "common\ncommon2") for i in range(10)] + [(50, "common\nx"), (50, "unique line\ncommon2"), (None, "common\nmine"), (None, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], f"{DOCS}, dropped string")
    found = lines.drop_repeated_lines(docs, 10).where("doc_id = 50 OR doc_id IS NULL").collect()
    assert {(r["doc_id"], r["text"], r["_n_dropped"], r["dropped"]) for r in found} == {
        (50, "x", 1, "clash"), (50, "unique line", 1, "clash"), (None, "mine", 1, "clash"), (None, "", 0, "clash")
    }


def test_every_text_of_an_id_has_its_links(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(5, first), (5, second), (7, f"{first} more"), (8, f"{second} more"), (None, third), (9, f"{third} more"), (None, "alone")]
    found = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter([(5, 5), (5, 5), (7, 5), (8, 5), (None, 9), (9, 9), (None, None)])


def test_a_repeated_page_is_stored_once(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "v", "same"), (2, "u", "same"), (None, "u", "same"), (3, "u", "other"), (None, None, "none"), (None, None, "none")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = warc.resolve_revisits(pages).collect()
    assert Counter((r["page_id"], r["html"], r["first_id"]) for r in found) == Counter(
        [(1, "same", None), (1, None, 1), (1, None, 1), (2, None, 1), (None, None, 1), (3, "other", None), (None, "none", None), (None, None, None)]
    )
    assert all(r["html"] for r in warc.resolve_revisits(pages, min_bytes=100).collect())


def test_mixture_splits_rows_without_id(spark):
    rows = spark.range(1000).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS source", "concat('w', id, ' x y') AS text")
    sized = mixing.sized_documents(rows)
    plan = mixing.plan_mixture(sized)
    taken = mixing.with_copies(rows, plan).selectExpr("source", "3 * _copies AS n").groupBy("source").sum("n").collect()
    target = {r["source"]: r["target"] for r in plan.collect()}
    assert all(abs(r[1] - target[r[0]]) <= 3 for r in taken)


def test_rows_without_id_are_not_held_out(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (2, "c")], DOCS)
    assert all(r[0] is not None for r in docs.select(quality.held_out("doc_id")).collect())
    labels = spark.createDataFrame([(None, 1), (1, 1), (1, None), (2, 0)], "doc_id bigint, quality int")
    assert 0 <= quality.learn_quality(docs, labels).probability(quality.text_statistics(docs.toArrow().column("text").combine_chunks()))[0] <= 1


def ratios(rows, trusted, buckets):
    """Mean log-likelihood ratio per text, from word and word-pair counts in plain Python."""
    mix = lambda *values: values[0] if len(values) == 1 else xxhash.xxh64_intdigest(struct.pack("<Q", values[1]), xxhash.xxh64_intdigest(struct.pack("<Q", values[0]), 42))
    raw, good, own = Counter(), Counter(), defaultdict(list)
    for id, text in rows:
        h = [xxhash.xxh64_intdigest(w.encode(), 42) for w in (text or "").split()]
        signed = [g - 2**64 if g >= 2**63 else g for g in [*h, *(mix(a, b) for a, b in zip(h, h[1:]))]]
        own[id] = [g % buckets for g in signed]
        raw.update(own[id])
        good.update(own[id] if id in trusted else [])
    share = lambda counts, b: log(counts[b] / counts.total() + rules.SMOOTHING / buckets)
    ratio = {b: round(1000 * (share(good, b) - share(raw, b))) for b in raw}
    return {id: sum(ratio[b] for b in used) / 1000 / len(used) if used else 0.0 for id, used in own.items()}


@pytest.mark.parametrize("local", [1 << 21, 20])
def test_likelihood_scores_match_plain_counts(spark, monkeypatch, local):
    monkeypatch.setattr(rules, "LOCAL_BUCKETS", local)
    rows = [(i, " ".join(f"w{(i * k * k) % (7 + i % 40)}" for k in range(i % 50))) for i in range(200)] + [(200, None), (201, "  ")]
    docs = spark.createDataFrame(rows, DOCS)
    trusted = set(range(0, 200, 3))
    found = rules.quality_rules(docs, docs.where("doc_id % 3 = 0 AND doc_id < 200")).collect()
    expected = ratios(rows, trusted, rules.bucket_count(docs))
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(expected, abs=1e-9)
    assert all(r["kept"] == (not r["base_failed"] and r["score"] >= rules.LEAST_SCORE) for r in found)
    assert rules.quality_rules(docs.where(F.lit(False)), docs).count() == 0


def test_uses_of_words_are_scored_where_the_text_lies(spark, monkeypatch):
    monkeypatch.setattr(rules, "LOCAL_BUCKETS", 20)
    rows = [(i, " ".join(f"w{(i * k * k) % (7 + i % 40)}" for k in range(i % 50))) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    buckets = rules.bucket_count(docs)
    counts = rules.log_ratios(docs, docs.where("doc_id % 3 = 0"), buckets)
    assert counts.count() == buckets > 40
    assert counts.agg(F.sum("raw")).first()[0] == sum(max(0, 2 * len(text.split()) - 1) for _, text in rows)
    keyed = docs.selectExpr("doc_id AS _id", "xxhash64(text) AS _key", "text AS _text")
    plan = rules.mean_ratios(keyed, counts, buckets)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("kind", ["bigint", "int", "string"])
def test_trusted_texts_are_marked_where_they_lie(spark, kind):
    ids = [None, -65, -64, -1, 0, 1, 63, 64, 64, 1 << 30]
    texts = spark.createDataFrame([(i, f"t{i}") for i in ids], DOCS).selectExpr(f"CAST(doc_id AS {kind}) AS id", "text AS _text")
    trusted = spark.createDataFrame([(i,) for i in (None, -65, -1, 63, 64, 64, 5)], "id bigint").select(F.col("id").cast(kind))
    marked = rules.with_trust(texts, trusted)
    assert Counter(r["_text"] for r in marked.where("good = 1").collect()) == Counter(["t-65", "t-1", "t63", "t64", "t64"])
    assert marked.count() == len(ids)
    shuffles = [line for line in marked._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("_text" not in line for line in shuffles)


def test_few_tasks_count_the_uses_of_buckets(spark, monkeypatch):
    plans = []
    stored = rules.stored
    monkeypatch.setattr(rules, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    docs = spark.createDataFrame([(i, f"w{i} x y") for i in range(100)], DOCS).repartition(100)
    counts = rules.log_ratios(docs, docs.where("doc_id < 50"), 40)
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in plans[0] and "SortMergeJoin" not in plans[0]
    assert counts.agg(F.sum("raw")).first()[0] == 500
