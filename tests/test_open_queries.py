"""Queries without a fixed output: checked on built inputs and by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from snapshot_audit.plans import commits, drift, reviews
from snapshot_audit.plans.captures import Capture
from snapshot_audit.sources import LISTING_PAGES_SCHEMA, TXN_LOG_LINES_SCHEMA

# Made-up workspaces, jobs and log lines for the tests.
SRC = "https://src-test.example/"
TGT = "https://tgt-test.example/"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    out = []
    for i, (ws, kind, records) in enumerate(rows):
        out.append((i, ws, T0, kind, None, 0, T0, 200, json.dumps({kind: records})))
    return spark.createDataFrame(out, LISTING_PAGES_SCHEMA)


def _job(name, cron="0 0 1 * * ?", fmt="MULTI_TASK"):
    return {"settings": {"name": name, "format": fmt, "schedule": {"quartz_cron_expression": cron,
                                                                    "timezone_id": "UTC"}}}


def test_job_name_families(spark):
    pages = _pages(spark, [(SRC, "jobs", [_job("Nightly-Load-1"), _job("nightly_load 2"), _job("nightly load (copy)"),
                                          _job("weekly-report"), _job("other", cron="x")])])
    fams = {r["family"]: r for r in drift.job_name_families(pages).collect()}
    assert set(fams) == {"nightly load"}
    fam = fams["nightly load"]
    assert (fam["jobs"], fam["distinct_names"], fam["distinct_settings"]) == (3, 3, 1)


def test_renamed_resource_matching(spark):
    src_jobs = [_job("billing-v1", cron="0 5 * * * ?"), _job("same"), _job("dup-a", cron="c"), _job("dup-b", cron="c"), _job("load sales", cron="d"), _job("load staff", cron="d")]
    tgt_jobs = [_job("billing-v2", cron="0 5 * * * ?"), _job("same"), _job("dup-c", cron="c"), _job("dup-d", cron="c"), _job("Load_Staff_v2", cron="d"), _job("load_sales_v2", cron="d")]
    pages = _pages(spark, [(SRC, "jobs", src_jobs), (TGT, "jobs", tgt_jobs)])
    us = int(T0.timestamp() * 1_000_000)
    pairs = drift.renamed_resource_matching(pages, Capture(SRC, us), Capture(TGT, us)).collect()
    # Equal settings are told apart by the names' families; where these don't help either, nothing is guessed.
    assert sorted((r["kind"], r["source_name"], r["target_name"]) for r in pairs) == [
        ("jobs", "billing-v1", "billing-v2"), ("jobs", "load sales", "load_sales_v2"), ("jobs", "load staff", "Load_Staff_v2"),
    ]
    assert all(0 < r["name_similarity"] < 1 for r in pairs)


def test_renamed_numbered_resources(spark):
    src_jobs = [_job(n) for n in ("etl_1", "etl_2", "etl_12", "report_v1", "report_v2", "tie 7")]
    tgt_jobs = [_job(n) for n in ("etl-1-new", "etl-2-new", "ETL 012", "report-v1-new", "report-v2-new", "tie-7", "tie_7")]
    pages = _pages(spark, [(SRC, "jobs", src_jobs), (TGT, "jobs", tgt_jobs)])
    us = int(T0.timestamp() * 1_000_000)
    pairs = drift.renamed_resource_matching(pages, Capture(SRC, us), Capture(TGT, us)).collect()
    assert sorted((r["source_name"], r["target_name"]) for r in pairs) == [
        ("etl_1", "etl-1-new"), ("etl_12", "ETL 012"), ("etl_2", "etl-2-new"),
        ("report_v1", "report-v1-new"), ("report_v2", "report-v2-new"),
    ]


def _commit_line(db, table, version, ms):
    path = f"lake/{db}/{table}/_delta_log/{version:020d}.json"
    line = json.dumps({"commitInfo": {"timestamp": ms, "operation": "WRITE", "userName": "u"}})
    return (path, 0, line, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc))


def test_commit_rate_anomalies(spark):
    day = 86_400_000
    base = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [_commit_line("db", "steady", v, base + v * day) for v in range(60)]
    burst = [_commit_line("db", "bursty", v, base + v * day) for v in range(60)]
    burst += [_commit_line("db", "bursty", 100 + k, base + 30 * day + k * 1000) for k in range(40)]
    silent = [_commit_line("db", "silent", 20 * v + k, base + v * day + k * 1000) for v in range(45) for k in range(20)]
    quiet = [_commit_line("db", "quiet", k, base + d * day + k) for k, d in enumerate([0, 12, 24, 24, 24, 36, 48, 59])]
    lines = spark.createDataFrame(rows + burst + silent + quiet, TXN_LOG_LINES_SCHEMA)
    flagged = commits.commit_rate_anomalies(commits.scan_commit_history(lines)).collect()
    assert sorted((r["table_name"], r["change"], str(r["day"]), r["amount"]) for r in flagged) == [
        ("bursty", "burst", "2026-03-31", 41), ("quiet", "burst", "2026-03-25", 3), ("silent", "silence", "2026-04-15", 15),
    ]


def test_retirement_model_held_out_auc(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = reviews.run_table_retirement_model(spark, data_dir)
    labels = reviews.run_latest_review_decisions(spark, data_dir).where(F.col("decision").isin("retire", "migrate"))
    j = scores.join(
        labels,
        (reviews.identity(scores["database"]) == labels["db_name"])
        & (reviews.identity(scores["table"]) == labels["table_name"]),
    ).select("p_retire", (F.col("decision") == "retire").cast("int").alias("y")).collect()
    assert len(j) >= 50
    pos = [r["p_retire"] for r in j if r["y"] == 1]
    neg = [r["p_retire"] for r in j if r["y"] == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.65
    assert all(0.0 <= r["p_retire"] <= 1.0 for r in scores.collect())


def test_creation_times_come_from_the_details(spark):
    # Made-up descriptions: a column named like the detail, another day format, no creation time.
    rows = [("d", "t", 0, "Created Time", "string"), ("d", "t", 9, "Created Time", "Fri May 22 12:17:55 UTC 2026"),
            ("d", "u", 9, "Created Time", "Thu Jul 09 01:02:03 UTC 2026"), ("d", "v", 9, "Created Time", "UNKNOWN"), ("d", "w", 9, "Owner", "x")]
    described = spark.createDataFrame(rows, "db_name string, table_name string, pos int, col_name string, data_type string")
    found = reviews.creation_times(described).selectExpr("_t", "unix_seconds(created_at)").collect()
    assert {tuple(r) for r in found} == {("t", 1779452275), ("u", 1783558923), ("v", None)}
