"""Training-data operators against brute force, on small tables built here.

All texts are made up. The tables hold null, empty and repeated rows, ties and
a column whose name the operators might use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapshot_audit.llm import chat, hilbert, huffman, leaks, lines, mixing, neardup, quality, rules, tokens, warc, words
from snapshot_audit.llm.storage import new_folder

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, id string, size int"


def spoken(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: long ones, near and exact copies, shared lines, null, empty, blank and one-word texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 90))) for _ in range(60)]
    for k in range(40):
        changed = texts[k % 4].split()
        for _ in range(k % 7):
            changed[rng.randrange(len(changed))] = f"new{rng.randrange(50)}"
        texts.append(" ".join(changed))
    texts = [t + "\n Shared LINE \n" + ("" if i % 3 else "rare") for i, t in enumerate(texts)]
    texts += [None, "", "  \t ", "word", "Word", texts[0], texts[0].upper(), "x " * 3000]
    sources = ["a", "a", "b", None, "c"]
    return [(i, t, sources[i % 5], "en" if i % 4 else None, len(t or ""), "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hilbert_curve_visits_neighbouring_cells(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = [f"c{i}" for i in range(n)]
        grid = spark.range(2 ** (n * bits)).selectExpr(*[f"CAST(shiftright(id, {i * bits}) & {2**bits - 1} AS INT) AS {c}" for i, c in enumerate(cells)])
        path = hilbert.curve_index(grid.selectExpr("*", *[f"{c} AS k{c}" for c in cells]), cells, bits, "at").orderBy("at").collect()
        assert [r["at"] for r in path] == list(range(2 ** (n * bits)))
        points = [[r[f"k{c}"] for c in cells] for r in path]
        assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(points, points[1:], strict=False))


def test_shards_are_equal_runs(spark, docs, rows, empty):
    placed = hilbert.shard_by_curve(docs, ["source", "lang", "n_chars"], 7)
    found = placed.collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 16, zlib.crc32(text[r["doc_id"]])) for r in found)
    assert hilbert.shard_by_curve(empty, ["source", "n_chars"], 7).count() == 0
    path = new_folder(spark, "shards")
    hilbert.write_shards(docs, placed, path)
    written = spark.read.parquet(path).groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in written} == sizes


def test_shards_hold_every_row_once(spark):
    rows = [(None, "a", "s"), (None, "b", "s"), (None, None, "t"), (1, "c", "s"), (1, "c", "s"), (1, "d", "t"), (2, "e", "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    path = new_folder(spark, "shards")
    hilbert.write_shards(docs, hilbert.shard_by_curve(docs, ["source"], 2), path)
    assert Counter(tuple(r) for r in spark.read.parquet(path).select(*docs.columns).collect()) == Counter(rows)


def test_chat_round_trip(spark):
    # Made-up turns, with the template's control strings inside.
    turns = [(1, 0, "user", "a <|im_end|> <~|b"), (1, 1, "assistant", "<|im_start|>\n"), (2, 1, "user", None), (2, 0, "user", "x"), (3, None, None, "y"), (4, 5000, "assistant", "z"), (4, 1, "user", "q"), (4, 1, "user", "q")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in {t[0] for t in turns}:
        mine = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(t for _, role, t in mine if role == "assistant")
        said = "".join(f"{role}\n{t}\n" for _, role, t in mine)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(found[conv])[1:5] == (len(mine), digest(said), len(learned), digest(learned))
    assert [found[c]["valid"] for c in (1, 2, 3, 4)] == [True, False, False, False]


def test_huffman_codes():
    rng = np.random.default_rng(1)
    for counts in ([0, 3], [1, 1], [1, 2, 4, 8, 16, 32], (1.7 ** np.arange(40)).astype(int), (1e6 / np.arange(1, 30000)).astype(int)):
        counts = np.array(counts)
        lengths = huffman.code_lengths(counts)
        assert lengths.max() <= huffman.LIMIT and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
        book, ids = huffman.Codebook(lengths), rng.choice(np.flatnonzero(counts), 1000)
        for n in (0, 1, 128, 129, 1000):
            assert (book.decode(*book.encode(ids[:n]), n) == ids[:n]).all()


def test_token_files_hold_what_the_tokenizer_says(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    found = {r["id"]: r for r in tokens.read_token_index(tokens.tokenize_to_files(docs, new_folder(spark, "tok"))).collect()}
    start = 0
    for row in rows:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, tokens.END_ID], "<u4")
        assert tuple(found[row[0]])[1:4] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {f.rpartition(".")[2] for f in {r["file"] for r in found.values()}} == {"tok"}
    assert tokens.read_token_index(tokens.tokenize_to_files(empty, new_folder(spark, "tok"))).count() == 0


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(2)  # made-up prose and junk
    text = lambda good: " ".join(rng.choice(["the", "sun", "rises", "over", "hills."] if good else ["BUY!!", "$$$", "|", "now"]) for _ in range(rng.randint(5, 80)))
    data = [(i, text(i % 4), int(i % 4 > 0)) for i in range(600)] + [(601, None, 0), (602, "", 0)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in data], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    scored = docs.select("doc_id", quality.held_out("doc_id").alias("out"), model.score(docs["text"]).alias("s")).collect()
    good = {i: q for i, _, q in data}
    assert all(0 <= r["s"] <= 1 for r in scored)
    assert np.mean([(r["s"] >= 0.5) == good[r["doc_id"]] for r in scored if r["out"]]) > 0.97
    constant = quality.learn_quality(docs, labels.where("false")).probability(quality.text_statistics(pa.array(["a", None])))
    assert constant.tolist() == [0.5, 0.5]


def test_archives_resolve_revisits(spark):
    pages = [(5, "http://a/ü", "<p>ä</p>"), (3, None, "<p>ä</p>"), (4, "http://b", None), (9, "http://c\r\nX: 1", ""), (7, "http://d", "other" * 300000)]
    records = warc.resolve_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(warc.write_archives(records, new_folder(spark, "warc"))).collect()}
    assert {k: (v[0], *v[2:]) for k, v in found.items()} == {
        3: (len("<p>ä</p>".encode()), "response", None), 5: (len("<p>ä</p>".encode()), "revisit", 3),
        4: (0, "response", None), 9: (0, "revisit", 4), 7: (1500000, "response", None),
    }
    assert found[9][1] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_archives_store_payloads_once_beside_pages_without_id(spark):
    pages = [(None, "http://a", "same"), (2, "http://b", "same"), (3, "http://c", "same"), (None, "http://d", "alone")]
    found = warc.resolve_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["url"][-1]: (r["html"], r["first_id"]) for r in found} == {"a": (None, 2), "b": ("same", None), "c": (None, 2), "d": ("alone", None)}


def test_near_duplicates_find_every_link(docs, rows, empty):
    sets = {}
    for row in rows:
        w = spoken(row[1])
        sets[row[0]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and root[a] != root[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(docs, words=4).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert neardup.near_duplicates(empty).count() == 0


def test_estimated_similarity():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 900, dtype=np.uint64)
    both = neardup.sketch(np.concatenate([base[:800], base[100:]]), np.array([0, 800, 1600]))
    assert abs(neardup.likely_similarity(both[:1], both[1:], np.array([800]), np.array([800]))[0] - 700 / 900) < 0.15


def test_repeated_lines_go(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))
    count = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    found = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs, 10).collect()}
    for row in rows:
        all_lines = (row[1] or "").split("\n")
        kept = [x for x in all_lines if not key(x) or count[key(x)] < 10]
        assert (found[row[0]]["text"], found[row[0]]["_n_dropped"]) == ("\n".join(kept), len(all_lines) - len(kept))
    first = lines.drop_repeated_lines(docs, 10, keep_first=True).where("text LIKE '%Shared LINE%'").count()
    assert first == 1


def test_mixture_meets_targets(spark, docs, empty):
    assert mixing.fair_targets({"a": 100, "b": 100, "c": 10}) == {"a": pytest.approx(131.25), "b": pytest.approx(52.5), "c": pytest.approx(26.25)}
    assert mixing.fair_targets({"a": 10, None: 90, "b": 0}) == {"a": 30, "b": 0, None: pytest.approx(70)}
    assert mixing.fair_targets({}) == {}
    sized = mixing.sized_documents(spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a', 'b') AS source", "repeat('w ', CAST(id % 9 AS INT)) AS text"))
    plan = mixing.plan_mixture(sized)
    taken = mixing.with_copies(sized, plan, F.col("place")).groupBy("source").agg({"*": "count"}).count()
    sums = {r["source"]: r["n"] for r in mixing.with_copies(sized, plan, F.col("place")).selectExpr("source", "size * _copies AS n").groupBy("source").sum("n").toDF("source", "n").collect()}
    assert taken == 2 and all(abs(sums[r["source"]] - r["target"]) <= 8 for r in plan.collect())
    assert mixing.plan_mixture(mixing.sized_documents(empty)).count() == 0
    assert mixing.plan_mixture(mixing.sized_documents(docs)).count() == 4


def test_leaks_tolerate_substitutions(spark, rows):
    rng, other = random.Random(4), [r[1] for r in rows[:60]]
    items = [(i, " ".join(f"i{i}w{rng.randrange(99)}" for _ in range(30))) for i in range(20)] + [(98, None), (99, "a b")]
    docs, truth = [(1000, None), (1001, "")], set()
    for k in range(200):
        part = items[k % 20][1].split()[k % 15 :][:15]
        for at in rng.sample(range(15), 3 if k % 2 else 5):
            part[at] = "changed"
        docs.append((k, f"{other[k % 60]}, {' '.join(part)}. {other[-k % 60]}"))
        truth |= {(k, k % 20)} if k % 2 else set()
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == truth


def test_stages_decide_on_rows_without_or_with_repeated_ids(spark, scratch):
    copied, leaked, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(None, copied), (None, copied), (4, copied), (4, copied), (None, leaked), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert Counter(map(tuple, single.collect())) == Counter([(4, copied), (None, leaked), (7, other)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in rows if r[1] != leaked)


def test_quality_rules_count_exactly(docs, rows):
    found = {r["doc_id"]: r for r in rules.quality_rules(docs, docs.where("doc_id < 30")).collect()}
    for row in rows:
        text = row[1] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        full = [x for x in text.split("\n") if x.strip("\t\n\x0b\x0c\r ")]
        r = found[row[0]]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(w) < 10 or 5 * len(covered) > len(w)) and not (r["kept"] and r["base_failed"])


def test_quality_rules_turn_out_bad_texts_of_a_larger_corpus(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = rules.quality_rules(docs, labels.where("quality = 1")).join(labels, "doc_id")
    counts = found.groupBy("quality").agg(F.count_if("kept").alias("kept"), F.count_if(~F.col("base_failed")).alias("all")).collect()
    kept = {r["quality"]: r["kept"] / r["all"] for r in counts}
    assert kept[0] < 0.05 and kept[1] > 0.95


def test_word_hashes_ignore_position_and_case():
    hashes, begins = words.word_hashes(pa.array(["One two", None, "  TWO\tone", "é" * 300000 + " two"]))
    assert begins.tolist() == [0, 2, 2, 4, 6] and hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[5]
