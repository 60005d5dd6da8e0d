"""Plans that recreate groups and tables, missing accounts and copy batches, on made-up inputs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snapshot_audit.plans import rebuild
from snapshot_audit.plans.captures import resolve_sides
from snapshot_audit.plans.decisions import copy_batches
from snapshot_audit.plans.sync import pool_create_configs
from snapshot_audit.sources.tables import SCHEMAS

AT = datetime(2026, 1, 1)


@pytest.fixture()
def pages(spark):
    """Made-up users, groups, jobs and clusters of a source and a target workspace."""
    user = lambda i, name, active=True: {"id": i, "userName": name, "active": active}
    group = lambda i, name, *refs: {"id": i, "displayName": name, "members": [{"$ref": r} for r in refs]}
    cluster = {"cluster_name": "c", "spark_version": "1", "azure_attributes": {"first_on_demand": 1, "availability": "x"}, "autotermination_minutes": 1, "node_type_id": "n"}
    bodies = {
        ("https://src-a", "users"): ("Resources", [user("1", "ann"), user("2", "bob"), user("3", "cy"), user("4", "dee")]),
        ("https://src-a", "groups"): ("Resources", [
            group("10", "new", "Users/1", "Users/2", "Groups/11"), group("11", "old", "Users/1", "Users/3"), group("12", "same", "Users/1"), group("13", "bare"), group("14", "old", "Users/4")]),
        ("https://src-a", "jobs"): ("jobs", [{"job_id": 5, "creator_user_name": "bob", "settings": {"name": "j", "format": "f"}}] * 2 + [{"job_id": 6, "creator_user_name": 7, "settings": {"name": "k", "format": "f"}}]),
        ("https://src-a", "clusters"): ("clusters", [{"cluster_id": "x", "creator_user_name": "svc", **cluster}, {"creator_user_name": "ann", **cluster}]),
        ("https://tgt-a", "users"): ("Resources", [user("91", "ann"), user("93", "cy"), user("94", "cy"), user("95", "bob", False), user("96", "dee")]),
        ("https://tgt-a", "groups"): ("Resources", [group("80", "old", "Users/91"), group("81", "same", "Users/91", "Users/93")]),
    }
    rows = [(i, w, AT, kind, None, 0, AT, 200, json.dumps({key: records})) for i, ((w, kind), (key, records)) in enumerate(bodies.items())]
    return spark.createDataFrame(rows, SCHEMAS["listing_pages"])


def test_groups_get_the_members_they_lack(pages):
    found = {tuple(map(str, r)) for r in rebuild.plan_group_sync(pages, *resolve_sides(pages)).collect()}
    assert found == {
        ("new", "create", "None", "['80', '91', '95']", "[]"),
        ("old", "update", "80", "['96']", "['user:cy']"),
        ("bare", "create", "None", "[]", "[]"),
    }


def test_create_statements_run_whatever_names_hold(spark, scratch):
    odd = "a`b 'c' \\n;--é"
    tables = [("default", "t1", False), ("default", "v1", False), ("default", "gone", False), ("", "temporary", True)]
    details = [("", None, None), ("# Detailed Table Information", "", ""), ("Provider", "parquet", None), ("Location", f"{scratch}/it's", None), ("Type", "EXTERNAL", None), ("Owner", "ann", None)]
    rows = [("Provider", "int", odd), (odd, "struct<a:int,b:string>", None), *details]
    view = [("x", "int", None), ("", None, None), ("View Text", "SELECT 1 AS x, 'a' AS y", None), ("Type", "VIEW", None)]
    described = [("default", t, i, *r) for t, own in (("t1", rows), ("v1", view)) for i, r in enumerate(own)]
    plan = rebuild.plan_metastore_sync(spark.createDataFrame(tables, SCHEMAS["metastore_tables"]), spark.createDataFrame(described * 2, SCHEMAS["table_descriptions"]))
    found = {r["table"]: r for r in plan.collect()}
    assert (found["gone"]["create_statement"], found["gone"]["columns"]) == (None, [])
    assert (found["t1"]["provider"], found["t1"]["owner"], len(found["t1"]["columns"])) == ("parquet", "ann", 2)
    for name in ("t1", "v1"):
        spark.sql(found[name]["create_statement"])
    try:
        made = spark.table("default.`t1`").schema
        assert [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in made] == [("Provider", "int", odd), (odd, "struct<a:int,b:string>", None)]
        assert [tuple(r) for r in spark.table("default.`v1`").collect()] == [(1, "a")]
    finally:
        spark.sql("DROP TABLE default.`t1`")
        spark.sql("DROP VIEW default.`v1`")


def test_people_without_an_account(spark, pages):
    history = spark.createDataFrame([("d", "t", "bob", AT), ("d", "t", "bob", datetime(2026, 2, 1)), ("d", "u", "bob", AT), ("d", "u", "ann", AT), ("d", "u", None, AT)], "db_name string, table_name string, user_name string, commit_ts timestamp")
    owners = spark.createDataFrame([("d", t, 5, "Owner", who, None) for t, who in (("t", "zoe"), ("u", "ann"), ("v", "zoe"))], SCHEMAS["table_descriptions"])
    found = rebuild.principals_without_account(pages, history, owners, *resolve_sides(pages)).collect()
    assert {tuple(r) for r in found} == {
        ("bob", "inactive", 2, datetime(2026, 2, 1), 0, 1, 0), ("svc", "absent", 0, None, 0, 0, 1), ("zoe", "absent", 0, None, 2, 0, 0)
    }


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_batches_are_as_equal_as_their_largest_table(spark, batches):
    files = spark.range(900).selectExpr("'d' AS database", "concat('t', floor(sqrt(id))) AS table", "IF(id % 50 = 0, NULL, id * id) AS size")
    found = copy_batches(files, batches)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, copy_batches(files.orderBy(F.desc("size")), batches).collect()))
    totals = [r[1] for r in found.groupBy("batch").sum("bytes").collect()]
    assert len(totals) == batches and max(totals) - min(totals) <= found.agg(F.max("bytes")).first()[0]
    assert tuple(found.agg(F.sum("files"), F.sum("bytes")).first()) == tuple(files.agg(F.count("*"), F.sum("size")).first())


def test_pool_configs_keep_nested_fields_and_leave_out_broken_pools(spark):
    """Made-up pools: one whole, one repeated, one that lacks a field and one with a number as text."""
    pool = {"instance_pool_name": "p", "min_idle_instances": 2, "node_type_id": "n", "idle_instance_autotermination_minutes": 9,
            "azure_attributes": {"availability": "SPOT", "other": 1}, "enable_elastic_disk": True, "instance_pool_id": "x", "stats": {}}
    broken = [{k: v for k, v in pool.items() if k != "node_type_id"}, pool | {"min_idle_instances": "2"}]
    body = json.dumps({"instance_pools": [pool, pool, *broken]})
    rows = spark.createDataFrame([(1, "https://src-a", AT, "instance_pools", None, 0, AT, 200, body)], SCHEMAS["listing_pages"])
    found = [(r["workspace"], r["captured_at"], r["config"].asDict(recursive=True)) for r in pool_create_configs(rows).collect()]
    config = {k: pool[k] for k in ("instance_pool_name", "node_type_id", "min_idle_instances", "idle_instance_autotermination_minutes", "enable_elastic_disk")}
    assert found == [("https://src-a", AT, config | {"azure_attributes": {"availability": "SPOT"}})] * 2
