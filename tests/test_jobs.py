"""Streaming restarts, history merges, pool config files and plan shapes."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapshot_audit.plans import commits, drift, listings, quality, reconcile, sync
from snapshot_audit.plans.kinds import KINDS
from snapshot_audit.plans.captures import list_captures, resolve_sides
from snapshot_audit.sources import read_listing_pages, read_txn_log_lines
from snapshot_audit.streaming import commits as stream_commits
from snapshot_audit.streaming import listings as stream_listings
from snapshot_audit.streaming.common import run_to_end


def _split_table(src_file: str, out_dir: str, parts: int, reverse: bool = False) -> None:
    """Copy a table into several files, rows shuffled across them."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(src_file)
    n = table.num_rows
    order = list(range(n))[::-1] if reverse else [(i * 7919) % n for i in range(n)]
    table = table.take(order)
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_commit_stream_survives_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "lines")
    _split_table(os.path.join(small_dir, "txn_log_lines.parquet"), src, 6)
    for result in stream_commits.RESULTS:
        root = os.path.join(scratch, result)
        run_to_end(stream_commits.start_commit_stream(spark, src, root, result, max_files_per_trigger=2))
        # A second run over the same folder resumes and finds nothing new.
        run_to_end(stream_commits.start_commit_stream(spark, src, root, result, max_files_per_trigger=2))
    got = sorted(tuple(r) for r in stream_commits.current_result(spark, os.path.join(scratch, "last_commit"), "last_commit").collect())
    assert got == sorted(tuple(r) for r in commits.run_table_last_commit(spark, small_dir).collect())
    hourly = stream_commits.current_result(spark, os.path.join(scratch, "hourly_commits"), "hourly_commits")
    direct = commits.run_scan_commit_history(spark, small_dir).groupBy(
        "db_name", "table_name", F.window("commit_ts", "1 hour").start.alias("window_start")
    ).count()
    assert sorted(tuple(r) for r in hourly.collect()) == sorted(tuple(r) for r in direct.collect())


def test_listing_ingest_and_monitor_in_batches(spark, odd_dir, scratch):
    src = os.path.join(scratch, "pages")
    _split_table(os.path.join(odd_dir, "listing_pages.parquet"), src, 4, reverse=True)
    root = os.path.join(scratch, "state")
    refreshes = []

    def refresh(session, r, batch_id):
        v = stream_listings.verdicts_from_state(session, r)
        refreshes.append(v is not None)

    run_to_end(stream_listings.start_ingest(spark, src, root, max_files_per_trigger=1, on_batch=refresh))
    assert len(refreshes) == 4
    final = sorted(tuple(r) for r in stream_listings.verdicts_from_state(spark, root).collect())
    assert final == sorted(tuple(r) for r in reconcile.run_validate_migration(spark, odd_dir).collect())
    summary = stream_listings.ingest_summary(spark, root).collect()
    pages = read_listing_pages(spark, odd_dir)
    assert sum(r["records"] for r in summary) == listings.listing_records(pages, list(KINDS)).count()
    assert sum(r["quarantined"] for r in summary) == quality.quarantined_records(pages).count()
    assert all(r["records"] == r["loaded"] + r["quarantined"] for r in summary)


def test_history_merge_matches_batch(spark, small_dir, scratch):
    pages = read_listing_pages(spark, small_dir)
    merged = drift.merge_all_captures(spark, pages, os.path.join(scratch, "history"))
    batch = drift.resource_history_merge(pages)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in batch.collect())
    versions = drift.capture_versions(pages)
    last = sorted(list_captures(pages), key=lambda c: c.captured_at_us)[-1]
    again = drift.merge_capture(merged, versions, last)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_pool_config_files(spark, small_dir, scratch):
    pages = read_listing_pages(spark, small_dir)
    source, _ = resolve_sides(pages)
    configs = sync.export_pool_configs(pages, source)
    out = os.path.join(scratch, "pools")
    sync.write_pool_config_files(configs, out)
    rows = configs.collect()
    for r in rows:
        with open(os.path.join(out, r["file_name"]), encoding="utf-8") as fh:
            doc = json.load(fh)
        assert list(doc) == ["instance_pool_name", "node_type_id", "min_idle_instances",
                             "idle_instance_autotermination_minutes", "azure_attributes", "enable_elastic_disk"]
        assert r["file_name"] == doc["instance_pool_name"] + ".json"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_dir):
    pages = read_listing_pages(spark, small_dir)
    src, tgt = resolve_sides(pages)
    for df in [reconcile.validate_migration(pages, src, tgt), reconcile.check_diff(pages, "jobs", src, tgt),
               commits.table_last_commit(commits.scan_commit_history(read_txn_log_lines(spark, small_dir)))]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = [line for line in _plan(reconcile.check_diff(pages, "jobs", src, tgt)).splitlines() if "PushedFilters" in line]
    assert scan and all("kind" in line and "workspace" in line for line in scan)


def test_written_tables(spark, small_dir, scratch):
    pages = read_listing_pages(spark, small_dir)
    src, tgt = resolve_sides(pages)
    verdicts = reconcile.write_validation(pages, src, tgt, os.path.join(scratch, "validation"))
    assert sorted(tuple(r) for r in verdicts.collect()) == sorted(
        tuple(r) for r in reconcile.validate_migration(pages, src, tgt).collect())
    missing = {r["check_name"]: r["missing_rows"] for r in verdicts.collect()}
    (run,) = reconcile.validation_runs(spark, os.path.join(scratch, "validation"))
    for check in reconcile.CHECKS:
        written = spark.read.parquet(f"{run}/missing/{check.name}").count()
        if missing[check.name] is not None:
            assert written == missing[check.name]
    bad = {r["check_name"]: r["count"] for r in spark.read.parquet(f"{run}/quarantine").groupBy("check_name").count().collect()}
    assert all(bad.get(r["check_name"], 0) == r["quarantined"] for r in verdicts.collect())
    lines = read_txn_log_lines(spark, small_dir)
    commits.write_commit_history(lines, os.path.join(scratch, "history"))
    assert spark.read.parquet(os.path.join(scratch, "history")).count() == commits.scan_commit_history(lines).count()
    from snapshot_audit.plans import catalog

    catalog.write_last_used_report(spark, small_dir, os.path.join(scratch, "last_used"))
    assert spark.read.parquet(os.path.join(scratch, "last_used")).count() == catalog.run_last_used_report(
        spark, small_dir).count()
    plan = sync.plan_pool_sync(pages, src, tgt.workspace)
    sync.write_sync_plan(plan, os.path.join(scratch, "plan"))
    assert spark.read.parquet(os.path.join(scratch, "plan")).count() == plan.count()


def _shuffled_types(df) -> list[str]:
    """Schemas of all exchanges in the plan that ``df`` starts with."""
    nodes, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "Exchange":
            found.append(node.schema().simpleString())
    return found


@pytest.mark.parametrize("check", ["jobs", "users", "groups", "init_scripts", "user_notebooks"])
def test_no_body_is_shuffled(spark, small_dir, check):
    pages = read_listing_pages(spark, small_dir).repartition(4)
    src, tgt = resolve_sides(pages)
    shuffled = [s for s in _shuffled_types(reconcile.check_diff(pages, check, src, tgt)) if "body:" not in s]
    assert len(shuffled) >= 2
    assert not any("variant" in s for s in shuffled)
