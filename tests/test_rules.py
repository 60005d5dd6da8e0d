"""Rules of the listing and migration checks on small literal inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from snapshot_audit.plans import listings, reconcile
from snapshot_audit.plans.captures import Capture
from snapshot_audit.sources import LISTING_PAGES_SCHEMA

# Made-up workspaces and records for the tests.
SRC = "https://src-test.example/"
TGT = "https://tgt-test.example/"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
ENV = {"users": "Resources", "groups": "Resources", "secret_scopes": "scopes"}


def page(pid, ws, kind, records=None, *, cap=T0, path=None, no=0, at=None, status=200, body=None):
    if body is None and records is not None:
        body = json.dumps({ENV.get(kind, kind): records})
    return (pid, ws, cap, kind, path, no, at or cap, status, body)


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES_SCHEMA)


def caps():
    return Capture(SRC, int(T0.timestamp() * 1e6)), Capture(TGT, int(T0.timestamp() * 1e6))


def job(name, fmt="SINGLE_TASK", **settings):
    return {"settings": {"name": name, "format": fmt, **settings}}


def diff(spark, rows, check):
    s, t = caps()
    return [tuple(r) for r in reconcile.check_diff(frame(spark, rows), check, s, t).collect()]


def test_bag_difference_counts_duplicates(spark):
    rows = [page(1, SRC, "jobs", [job("a"), job("a"), job("a")]), page(2, TGT, "jobs", [job("a")])]
    assert len(diff(spark, rows, "jobs")) == 2


def test_target_only_rows_and_empty_source_match(spark):
    rows = [page(1, SRC, "jobs", []), page(2, TGT, "jobs", [job("b")])]
    assert diff(spark, rows, "jobs") == []


def test_groups_are_membership_not_bag(spark):
    rows = [
        page(1, SRC, "groups", [{"displayName": "a"}, {"displayName": "a"}, {"displayName": None}]),
        page(2, TGT, "groups", [{"displayName": "a"}, {"displayName": None}]),
    ]
    assert diff(spark, rows, "groups") == []
    rows = [page(1, SRC, "groups", [{"displayName": "a"}, {"displayName": "a"}]), page(2, TGT, "groups", [])]
    assert diff(spark, rows, "groups") == [("a",), ("a",)]


def test_nulls_equal_and_case_matters(spark):
    rows = [
        page(1, SRC, "users", [{"userName": "x", "active": True}, {"userName": "A", "active": None}]),
        page(2, TGT, "users", [{"userName": "x", "active": True, "displayName": None}, {"userName": "a",
                                                                                       "active": None}]),
    ]
    assert diff(spark, rows, "users") == [(None, "A", None)]


def test_failed_page_fails_the_diff(spark):
    rows = [page(1, SRC, "jobs", [job("a")]), page(2, TGT, "jobs", status=503, body='{"error_code":"X"}')]
    with pytest.raises(Exception, match="successful fetch"):
        diff(spark, rows, "jobs")


def test_effective_fetch_is_latest_valid(spark):
    later = T0 + dt.timedelta(hours=3)
    rows = [
        page(1, SRC, "jobs", [job("old")], at=T0),
        page(2, SRC, "jobs", body='{"jobs": [{"settings"', at=later),  # truncated body, made up
        page(3, SRC, "jobs", [job("new")], at=T0 + dt.timedelta(hours=1)),
        page(4, SRC, "jobs", status=429, body='{"error_code":"REQUEST_LIMIT_EXCEEDED"}', at=later),
    ]
    out = listings.scan_listing(frame(spark, rows), "jobs").collect()
    assert [(r["page_id"], json.loads(r["record"])["settings"]["name"]) for r in out] == [(3, "new")]


def test_empty_directory_and_absent_key_give_no_rows(spark):
    rows = [page(1, SRC, "objects", body="{}", path="/Users/x"), page(2, SRC, "objects", body='{"objects": []}',
                                                                          path="/Users/y")]
    df = listings.normalize_kind(frame(spark, rows), "objects")
    assert df.count() == 0
    assert df.columns == ["workspace", "captured_at", "listed_path", "file_name", "file_path", "file_type"]


def test_strict_checks(spark):
    recs = [
        {"instance_pool_name": "p", "min_idle_instances": "1", "node_type_id": "n",
         "idle_instance_autotermination_minutes": 1, "azure_attributes": {"availability": "A"},
         "enable_elastic_disk": True},
        {"instance_pool_name": "p", "min_idle_instances": 1, "idle_instance_autotermination_minutes": 1,
         "azure_attributes": {"availability": "A"}, "enable_elastic_disk": True},
        {"instance_pool_name": "p", "min_idle_instances": 1, "node_type_id": None,
         "idle_instance_autotermination_minutes": 1, "azure_attributes": None, "enable_elastic_disk": True},
        {"instance_pool_name": "p", "min_idle_instances": 1, "node_type_id": None,
         "idle_instance_autotermination_minutes": 1, "azure_attributes": {"availability": None},
         "enable_elastic_disk": None},
        7,
    ]
    recs_df = listings.listing_records(frame(spark, [page(1, SRC, "instance_pools", recs)]), ["instance_pools"])
    q = [(r["field"], r["reason"]) for r in listings.quarantine(recs_df).orderBy("record").collect()]
    assert sorted(q) == sorted([
        ("min_idle_instances", "type"), ("node_type_id", "missing"), ("azure_attributes", "type"),
        ("instance_pool_name", "missing"),
    ])
    good = listings.normalize_kind(frame(spark, [page(1, SRC, "instance_pools", recs)]), "instance_pools").collect()
    assert [(r["name"], r["node_type_id"], r["elastic_disk_enabled"]) for r in good] == [("p", None, None)]


def test_job_schedule_rules(spark):
    recs = [
        job("a", schedule={"quartz_cron_expression": "0 0 * * * ?"}),
        job("b", schedule=None),
        job("c", schedule={"quartz_cron_expression": "x", "timezone_id": "UTC"}, timeout_seconds=60),
        {"settings": {"name": "d"}},
    ]
    recs_df = listings.listing_records(frame(spark, [page(1, SRC, "jobs", recs)]), ["jobs"])
    q = sorted((r["field"], r["reason"]) for r in listings.quarantine(recs_df).collect())
    assert q == [("settings.format", "missing"), ("settings.schedule.timezone_id", "missing")]
    rows = listings.normalize_kind(frame(spark, [page(1, SRC, "jobs", recs)]), "jobs").collect()
    assert sorted((r["job_name"], r["cron_schedule"], r["timeout_seconds"]) for r in rows) == [
        ("b", None, None), ("c", "x", 60)]


def test_secret_scope_flags(spark):
    recs = [
        {"name": "a", "backend_type": "DATABRICKS", "keyvault_metadata": {"resource_id": "r", "dns_name": "d"}},
        {"name": "b", "backend_type": "AZURE_KEYVAULT", "keyvault_metadata": {"resource_id": "r", "dns_name": "d"}},
        {"name": "c", "backend_type": "OTHER"},
        {"name": "d", "backend_type": None},
        {"name": "e", "backend_type": "AZURE_KEYVAULT"},
    ]
    rows = listings.normalize_kind(frame(spark, [page(1, SRC, "secret_scopes", recs)]), "secret_scopes")
    got = sorted(tuple(r)[2:] for r in rows.collect())
    assert got == [
        ("a", "true", "false", None, None),
        ("b", "false", "true", "r", "d"),
        ("c", "false", "false", None, None),
        ("d", "false", "false", None, None),
    ]


def test_object_names(spark):
    recs = [{"path": "/a/b", "object_type": "FILE"}, {"path": "/a/", "object_type": None},
            {"path": "b", "object_type": "NOTEBOOK"}]
    rows = listings.normalize_kind(frame(spark, [page(1, SRC, "objects", recs, path="/a")]), "objects")
    assert sorted(r["file_name"] for r in rows.collect()) == ["", "b", "b"]


def test_user_notebooks_one_level_only(spark):
    def objs(pid, ws, path, entries):
        return page(pid, ws, "objects", [{"path": p, "object_type": t} for p, t in entries], path=path)

    rows = [
        objs(1, SRC, "/Users", [("/Users/u1", "DIRECTORY"), ("/Users/file", "FILE"), ("/Users/u2", "DIRECTORY")]),
        objs(2, SRC, "/Users/u1", [("/Users/u1/nb", "NOTEBOOK"), ("/Users/u1/dir", "DIRECTORY"),
                                   ("/Users/u1/x", None)]),
        objs(3, SRC, "/Users/u1/dir", [("/Users/u1/dir/deep", "NOTEBOOK")]),
        objs(4, TGT, "/Users", []),
    ]
    assert diff(spark, rows, "user_notebooks") == [("nb", "/Users/u1/nb", "NOTEBOOK")]


def test_target_columns_aligned_by_name(spark):
    from snapshot_audit.operators.bag import bag_difference

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert sorted(tuple(r) for r in bag_difference(a, b).collect()) == [(1, "x"), (2, "y")]


def test_verdict_table(spark):
    rows = [
        page(1, SRC, "jobs", [job("a")]), page(2, TGT, "jobs", [job("a")]),
        page(3, SRC, "users", [{"userName": "u", "active": True}]), page(4, TGT, "users", []),
        page(5, SRC, "clusters", []), page(6, TGT, "clusters", status=500, body=None),
    ]
    s, t = caps()
    v = {r["check_name"]: (r["missing_rows"], r["verdict"]) for r in
         reconcile.validate_migration(frame(spark, rows), s, t).collect()}
    assert v["jobs"] == (0, "match")
    assert v["users"] == (1, "mismatch")
    assert v["clusters"] == (None, "error")
    assert v["secret_scopes"] == (0, "match")
    assert len(v) == 8


def test_page_split_does_not_matter(spark):
    one = [page(1, SRC, "jobs", [job("a"), job("b")]), page(2, TGT, "jobs", [])]
    two = [page(1, SRC, "jobs", [job("a")], no=0), page(3, SRC, "jobs", [job("b")], no=1), page(2, TGT, "jobs", [])]
    assert sorted(diff(spark, one, "jobs")) == sorted(diff(spark, two, "jobs"))


def test_repeated_records_are_counted_without_their_texts(spark, capsys):
    """Overlapping pages with made-up users; the first fetch of page 1 is replaced by a later one."""
    import json
    from datetime import datetime

    from snapshot_audit.plans.kinds import KINDS
    from snapshot_audit.plans.quality import duplicate_records
    from snapshot_audit.sources.tables import LISTING_PAGES_SCHEMA

    def page(page_id, capture, number, minute, *records, status=200):
        body = '{"%s": [%s]}' % (KINDS["users"].envelope, ", ".join(records))
        return page_id, "w", datetime(2026, 1, capture), "users", None, number, datetime(2026, 2, 1, 0, minute), status, body

    ann, turned, bob = '{"id": "1", "userName": "ann"}', '{"userName":"ann","id":"1"}', '{"id": "2", "userName": "bob"}'
    rows = [
        page(1, 1, 1, 0, bob, bob, bob),
        page(2, 1, 1, 5, ann, bob, ann),
        page(3, 1, 2, 1, turned),
        page(4, 1, 3, 1, bob, status=500),
        page(5, 2, 1, 1, ann, bob),
    ]
    found = duplicate_records(spark.createDataFrame(rows, LISTING_PAGES_SCHEMA))
    [row] = found.collect()
    assert (row.captured_at.day, json.loads(row.record), row.copies, row.pages) == (1, json.loads(ann), 3, 2)
    found.explain()
    grouped = [line.split("functions=")[0] for line in capsys.readouterr().out.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("record#" in keys for keys in grouped)
