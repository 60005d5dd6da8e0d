"""Ids, jobs and users to hand over, on made-up listings; and the ingested tables as users read them."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snapshot_audit.plans import drift
from snapshot_audit.plans.captures import resolve_sides
from snapshot_audit.plans.handover import plan_job_sync, resource_id_map, user_handover
from snapshot_audit.plans.kinds import KINDS
from snapshot_audit.plans.listings import normalize_kind
from snapshot_audit.sources import read_listing_pages
from snapshot_audit.sources.tables import LISTING_PAGES_SCHEMA
from snapshot_audit.plans.captures import list_captures, resolve_sides
from snapshot_audit.plans.quality import quarantined_records
from snapshot_audit.plans.reconcile import run_snapshot_diff, run_union_listings, snapshot_diff, union_listings
from snapshot_audit.streaming.common import run_to_end
from snapshot_audit.streaming.listings import current_rows, ingest_summary, ingested_rows, start_ingest

SOURCE, TARGET = "https://src-a.example/", "https://tgt-b.example/"
AT = datetime(2026, 1, 1)


def cluster(id, name, creator="ann"):
    attributes = {"first_on_demand": 1, "availability": "SPOT"}
    return {"cluster_id": id, "cluster_name": name, "creator_user_name": creator, "spark_version": "1", "azure_attributes": attributes,
            "autotermination_minutes": 5, "node_type_id": "n"}


def job(id, name, creator="ann", **settings):
    return {"job_id": id, "creator_user_name": creator, "settings": {"name": name, "format": "SINGLE_TASK", **settings}}


@pytest.fixture(scope="module")
def sides(spark):
    listings = [
        (SOURCE, "clusters", None, {"clusters": [cluster("s1", "etl"), cluster("s1", "etl"), cluster("s2", "twice"), cluster("s3", "gone", "bob")]}),
        (TARGET, "clusters", None, {"clusters": [cluster("t1", "etl"), cluster("t2", "twice"), cluster("t3", "twice"), cluster("t4", "Gone")]}),
        (SOURCE, "jobs", None, {"jobs": [
            job(1, "a", existing_cluster_id="s1", schedule=None), job(1, "a", existing_cluster_id="s1", schedule=None),
            job(2, "b", "bob", existing_cluster_id="s2"), job(3, "c", "bob", max_retries=2), {"job_id": 4, "settings": 5},
        ]}),
        (TARGET, "jobs", None, {"jobs": [job(70, "a")]}),
        (SOURCE, "users", None, {"Resources": [{"id": "7", "userName": "ann", "active": True}, {"id": None, "userName": "bob", "active": True}]}),
        (TARGET, "users", None, {"Resources": [{"id": "8", "userName": "ann", "active": True}]}),
        (SOURCE, "objects", "/Users", {"objects": [{"path": "/Users/ann", "object_type": "DIRECTORY", "object_id": 5}]}),
        (SOURCE, "objects", "/Users/ann", {"objects": [{"path": "/Users/ann/x", "object_type": "NOTEBOOK", "object_id": 6}]}),
    ]
    names = [c.split()[0] for c in LISTING_PAGES_SCHEMA.split(", ")]
    rows = []
    for i, (workspace, kind, path, body) in enumerate(listings):
        row = {"page_id": i, "workspace": workspace, "captured_at": AT, "kind": kind, "listed_path": path, "page_no": 0,
               "fetched_at": AT, "status": 200, "body": json.dumps(body)}
        rows.append(tuple(row.get(n) for n in names))
    pages = spark.createDataFrame(rows, LISTING_PAGES_SCHEMA)
    return pages, *resolve_sides(pages)


def test_ids_map_through_names_that_are_not_ambiguous(sides):
    got = {(r["kind"], r["source_id"]): (r["name"], r["candidates"], r["target_id"]) for r in resource_id_map(*sides).collect()}
    assert got == {
        ("clusters", "s1"): ("etl", 1, "t1"), ("clusters", "s2"): ("twice", 2, None), ("clusters", "s3"): ("gone", 0, None),
        ("jobs", "1"): ("a", 1, "70"), ("jobs", "2"): ("b", 0, None), ("jobs", "3"): ("c", 0, None), ("users", "7"): ("ann", 1, "8"),
        ("objects", "5"): ("/Users/ann", 0, None), ("objects", "6"): ("/Users/ann/x", 0, None),
    }


def test_job_requests_name_the_targets_clusters(sides):
    got = sorted((r["job_name"], r["on_target"], r["cluster_reference"], json.dumps(json.loads(r["request_body"]), sort_keys=True))
                 for r in plan_job_sync(*sides).collect())
    body = lambda **settings: json.dumps({"format": "SINGLE_TASK", **settings}, sort_keys=True)
    a = ("a", True, "mapped", body(name="a", existing_cluster_id="t1", schedule=None))
    assert got == [a, a, ("b", False, "unmapped", body(name="b", existing_cluster_id=None)), ("c", False, "none", body(name="c", max_retries=2))]


def test_what_each_user_still_lacks(sides):
    assert sorted(tuple(r) for r in user_handover(*sides).collect()) == [("ann", False, 1, 0, 0), ("bob", True, 0, 2, 1)]


def test_ingested_tables_hold_the_rows_of_effective_fetches(spark, odd_dir, scratch):
    got = Counter((r["kind"], r["workspace"], r["captured_at"], r["row_json"]) for r in ingested_rows(spark, odd_dir, scratch).collect())
    pages, expected = read_listing_pages(spark, odd_dir), Counter()
    for kind in KINDS:
        rows = normalize_kind(pages, kind)
        fields = [c for c in rows.columns if c not in ("workspace", "captured_at")]
        text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("row_json")
        expected.update((kind, *r) for r in rows.select("workspace", "captured_at", text).collect())
    assert got == expected


def test_fetches_delivered_twice_are_loaded_once(spark, odd_dir, scratch):
    """Every fetch comes twice in one batch and again in a later one."""
    pages = read_listing_pages(spark, odd_dir)
    pages.union(pages).coalesce(1).write.parquet(f"{scratch}/in/listing_pages.parquet")
    pages.limit(10**6).coalesce(1).write.mode("append").parquet(f"{scratch}/in/listing_pages.parquet")
    run_to_end(start_ingest(spark, f"{scratch}/in/listing_pages.parquet", f"{scratch}/state", max_files_per_trigger=1))
    for kind in KINDS:
        once = normalize_kind(pages, kind)
        assert Counter(map(tuple, current_rows(spark, f"{scratch}/state", kind).select(*once.columns).collect())) == Counter(map(tuple, once.collect()))
    summary = ingest_summary(spark, f"{scratch}/state").agg(F.sum("loaded"), F.sum("quarantined")).first()
    assert tuple(summary) == (sum(normalize_kind(pages, kind).count() for kind in KINDS), quarantined_records(pages).count())


def test_any_capture_can_be_compared(spark, small_dir):
    pages = read_listing_pages(spark, small_dir)
    target = resolve_sides(pages)[1].workspace
    early, late = list_captures(pages, target)
    found = run_snapshot_diff(spark, small_dir, target, target, late.captured_at, early.captured_at.replace(tzinfo=None))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, snapshot_diff(pages, late, early).collect())) != Counter()
    listed = run_union_listings(spark, small_dir, target, ("/Users",), early.captured_at)
    assert Counter(map(tuple, listed.collect())) == Counter(map(tuple, union_listings(pages, early, ["/Users"]).collect()))


def test_stored_history_equals_one_built_at_once(spark, small_dir, scratch):
    report = Counter(map(tuple, drift.update_stored_history(spark, small_dir, scratch).collect()))
    whole = drift.run_resource_history_merge(spark, small_dir).collect()
    columns = ["workspace", "kind", "name", "valid_from", "valid_to", "version_json"]
    stored = drift.stored_history(spark, scratch).select(*columns).collect()
    assert Counter(map(tuple, stored)) == Counter(tuple(r[c] for c in columns) for r in whole)
    captures = {(r[0], r[1]) for r in report}
    assert len(report) == len(captures) * len(KINDS)
    for workspace, at, kind, opened, closed, current in report:
        rows = [r for r in whole if (r["workspace"], r["kind"]) == (workspace, kind)]
        assert opened == sum(r["valid_from"] == at for r in rows)
        assert closed == sum(r["valid_to"] == at for r in rows)
        assert current == sum(r["valid_from"] <= at and (r["valid_to"] is None or r["valid_to"] > at) for r in rows)
    assert Counter(map(tuple, drift.update_stored_history(spark, small_dir, scratch).collect())) == report
