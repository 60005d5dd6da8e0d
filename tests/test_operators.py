"""Operators against plain Python: bag difference, previous row, graph closure."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_difference, bag_surplus, expand_surplus
from snapshot_audit.operators.closure import pair_closure, reachable
from snapshot_audit.operators.sequence import with_previous

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "A", None]), st.sampled_from([1, 2, None])), max_size=12)


@settings(max_examples=15, deadline=None)
@given(left=rows, right=rows)
def test_bag_difference_is_counter_subtraction(spark, left, right):
    schema = "k string, v int"
    a = spark.createDataFrame(left, schema)
    b = spark.createDataFrame(right, schema)
    got = Counter(tuple(r) for r in bag_difference(a, b).collect())
    assert got == Counter(left) - Counter(right)


@settings(max_examples=8, deadline=None)
@given(left=rows, extra=rows)
def test_extra_target_rows_never_grow_the_diff(spark, left, extra):
    schema = "k string, v int"
    a = spark.createDataFrame(left, schema)
    base = bag_difference(a, a).count()
    assert base == 0
    more = bag_difference(a, spark.createDataFrame(extra, schema)).count()
    assert more <= len(left)


def test_expand_surplus_spreads_large_counts(spark):
    df = spark.createDataFrame([("hot", 10_000), ("cold", 3), ("none", 0)], "k string, surplus bigint")
    out = expand_surplus(df, chunk=1000)
    assert Counter(r["k"] for r in out.collect()) == Counter({"hot": 10_000, "cold": 3})


def test_bag_surplus_counts(spark):
    a = spark.createDataFrame([("x",)] * 5 + [("y",)], "k string")
    b = spark.createDataFrame([("x",)] * 2 + [("z",)], "k string")
    assert sorted(tuple(r) for r in bag_surplus(a, b, ["k"]).collect()) == [("x", 3), ("y", 1)]


def test_with_previous_matches_window_lag(spark):
    rng = random.Random(3)
    data = []
    for key in ["big", "small", "one"]:
        versions = sorted(rng.sample(range(0, 5000), {"big": 900, "small": 20, "one": 1}[key]))
        data += [(key, v, rng.randint(0, 10**6)) for v in versions]
    df = spark.createDataFrame(data, "k string, version bigint, ts bigint")
    got = with_previous(df, ["k"], "version", ["ts"], width=64)
    w = Window.partitionBy("k").orderBy("version")
    want = df.select("k", "version", "ts", F.lag("version").over(w).alias("previous_version"),
                     F.lag("ts").over(w).alias("previous_ts"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_reachable_handles_cycles_and_depth(spark):
    edges = spark.createDataFrame(
        [("c", "a", "b"), ("c", "b", "c"), ("c", "c", "a"), ("c", "c", "d"), ("x", "a", "z")],
        "cap string, src string, dst string",
    )
    start = spark.createDataFrame([("c", "a")], "cap string, node string")
    got = sorted(tuple(r) for r in reachable(start, edges, ["cap"], with_depth=True).collect())
    assert got == [("c", "a", 0), ("c", "b", 1), ("c", "c", 2), ("c", "d", 3)]
    pairs = spark.createDataFrame([("c", "a", "a"), ("c", "d", "d")], "cap string, root string, node string")
    closure = sorted(tuple(r) for r in pair_closure(pairs, edges, ["cap"]).collect())
    assert ("c", "a", "d", 3) in closure and ("c", "d", "d", 0) in closure
    assert not any(r[1] == "d" and r[2] != "d" for r in closure)


def test_plans_do_not_grow_with_the_depth_of_the_graph(spark, monkeypatch, capsys):
    """Each round's frontier is read from storage, whatever rounds came before."""
    sizes, empty = [], type(spark.range(1)).isEmpty

    def recorded(frame):
        frame.explain()
        sizes.append(len(capsys.readouterr().out))
        return empty(frame)

    monkeypatch.setattr(type(spark.range(1)), "isEmpty", recorded)
    edges = spark.createDataFrame([("c", i, i + 1) for i in range(6)], "cap string, src int, dst int")
    start = spark.createDataFrame([("c", 0)], "cap string, node int")
    got = sorted(tuple(r) for r in reachable(start, edges, ["cap"], with_depth=True).collect())
    assert got == [("c", i, i) for i in range(7)]
    pairs = start.select("cap", F.col("node").alias("root"), "node")
    assert pair_closure(pairs, edges, ["cap"]).count() == 7
    assert len(sizes) == 14 and max(sizes) < 1000


def test_bag_difference_on_any_table_with_ignored_columns(spark):
    a = spark.createDataFrame([("s", 1, "x"), ("s", 1, "x"), ("s", 2, None)], "workspace string, k int, v string")
    b = spark.createDataFrame([("t", 1, "x"), ("t", 2, None)], "workspace string, k int, v string")
    got = sorted(tuple(r) for r in bag_difference(a, b, ignore=("workspace",)).collect())
    assert got == [(1, "x")]


def test_validation_summary(spark):
    from snapshot_audit.plans.reconcile import validation_summary

    empty = spark.createDataFrame([], "k int")
    two = spark.createDataFrame([(1,), (1,)], "k int")
    got = sorted(tuple(r) for r in validation_summary({"a": empty, "b": two}).collect())
    assert got == [("a", 0, True), ("b", 2, False)]
