"""Inputs that once were dropped, overwritten or ended a job. All rows are made up."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from snapshot_audit.plans.listings import effective_pages, parsed_body, scan_listing
from snapshot_audit.plans import drift, identity, objects, reviews, sync
from snapshot_audit.sources.tables import SCHEMAS
from snapshot_audit.streaming.common import run_to_end, stream_input

AT = datetime(2024, 1, 1)


def test_late_files_are_streamed(spark, scratch):
    source, state, out = (os.path.join(scratch, d) for d in ("in", "state", "out"))

    def add(values, age_days):
        spark.createDataFrame([(v,) for v in values], "v int").coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            path = os.path.join(source, name)
            if name.endswith(".parquet") and path not in seen:
                seen.add(path)
                os.utime(path, (time.time() - age_days * 86400,) * 2)
        df = stream_input(spark, source, "v int")
        run_to_end(df.writeStream.format("parquet").option("path", out).option("checkpointLocation", state).trigger(availableNow=True).start())

    seen = set()
    add([1, 2, 3], 0)
    add([4, 5], 10)
    assert spark.read.parquet(out).count() == 5


def test_every_pool_config_has_its_file(spark, scratch):
    names = ["a.json", "a.json", "b/c.json", None, "a%copy2.json"]
    configs = spark.createDataFrame([(n, json.dumps({"n": i})) for i, n in enumerate(names)], "file_name string, config_json string")
    sync.write_pool_config_files(configs, os.path.join(scratch, "pools"))
    written = {n: json.load(open(os.path.join(scratch, "pools", n)))["n"] for n in os.listdir(os.path.join(scratch, "pools"))}
    assert written == {"a.json": 0, "a%copy2.json": 1, "b%2Fc.json": 2, "%unnamed.json": 3, "a%25copy2.json": 4}


def test_root_of_paths_without_segments(spark):
    body = json.dumps({"objects": [{"path": p, "object_type": "DIRECTORY"} for p in ("/", "", "/a", "/a/b/c")]})
    shape = "page_id bigint, workspace string, captured_at timestamp, kind string, listed_path string, page_no int, fetched_at timestamp, status int, body string"
    pages = spark.createDataFrame([(1, "https://src-a", AT, "objects", "/", 0, AT, 200, body)], shape)
    assert {r["root"]: r["objects"] for r in objects.object_counts_by_root(pages).collect()} == {"/": 2, "/a": 1, "/a/b": 1}


def test_case_folding(spark):
    pairs = [("ﬁona", "FIONA", True), ("µ", "Μ", True), ("Straße", "STRASSE", True), ("ΟΔΟΣ", "οδος", True), ("ı", "i", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert rows.where((identity.fold_case(F.col("a")) == identity.fold_case(F.col("b"))) != F.col("same")).count() == 0


def test_job_families(spark):
    names = {"etl": "etl", "etl_copy": "etl", "ETL_v2": "etl", "etl v2 (3)": "etl", "42": "42", "test": "test", "copy (1)": "copy (1)"}
    rows = spark.createDataFrame(list(names.items()), "name string, family string")
    assert rows.where(drift.name_family(F.col("name")) != F.col("family")).count() == 0


def test_retirement_model_without_decisions(spark):
    tables = spark.createDataFrame([("db", "t", False), ("db", "u", False)], SCHEMAS["metastore_tables"])
    none = [spark.createDataFrame([], s) for s in map(SCHEMAS.get, ("table_descriptions", "txn_log_lines", "table_reviews"))]
    assert [r["p_retire"] for r in reviews.table_retirement_model(tables, *none).collect()] == [0.5, 0.5]


def test_bodies_count_as_one_json_object_or_not(spark):
    """Text after the object or a cut end spoils a page; a repeated key doesn't."""
    bodies = {
        1: '{"scopes": [{"name": "a", "name": "b"}, {"name": "c"}], "scopes_total": 2}',
        2: '{"scopes": [{"name": "a"}]} {"scopes": []}',
        3: '{"scopes": [{"name": "a"}]}x}',
        4: '{"scopes": [{"name": "a"}, {"na',
        5: "[]",
        6: ' {"scopes": null}\n',
        7: '{"scopes": {"name": "a"}}',
        8: None,
        9: '{"scopes": [{"name": "a"}]},{}]',
        10: '{"scopes": [{"name": "a"}]},{"\u241eend":1}]',
    }
    rows = [(i, "w", "secret_scopes", i, 200, body) for i, body in bodies.items()]
    shape = "page_id bigint, workspace string, kind string, page_no int, status int, body string"
    pages = spark.createDataFrame(rows, shape)
    pages = pages.selectExpr("*", "timestamp'2026-01-01' AS captured_at", "timestamp'2026-01-01' AS fetched_at", "CAST(NULL AS string) AS listed_path")
    failed = {r["page_no"]: r["failed"] for r in effective_pages(pages, with_doc=False).collect()}
    assert failed == {1: False, 2: True, 3: True, 4: True, 5: True, 6: False, 7: False, 8: True, 9: True, 10: True}
    found = scan_listing(pages, "secret_scopes").groupBy("page_id").agg(F.count("*").alias("n"), F.min("record").alias("r")).collect()
    assert {r["page_id"]: r["n"] for r in found} == {1: 2}
    assert next(r["r"] for r in found if r["page_id"] == 1) == '{"name":"b"}'


def test_bodies_beyond_the_size_of_one_variant_are_split(spark):
    record = '{"name": "%s"}' % ("n" * 1_000_000)
    body = F.concat(F.lit('{"scopes": ['), F.array_join(F.array_repeat(F.lit(record), 135), ","), F.lit("]}"))
    page = spark.range(1).select(F.lit(200).alias("status"), body.alias("body"))
    assert page.select(F.size(parsed_body()["scopes"])).collect()[0][0] == 135
