"""Starts of cron schedules against dates worked out by hand, and the load of made-up jobs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from snapshot_audit.plans.captures import Capture
from snapshot_audit.plans.schedules import cutover_job_load, due_starts, readable, unreadable_schedules
from snapshot_audit.sources.tables import LISTING_PAGES_SCHEMA


def hours_due(spark, schedules, start, hours=24 * 31, zone="UTC"):
    """{schedule: {(day, hour): starts}} in UTC."""
    start = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
    rows = spark.createDataFrame([(s, zone) for s in schedules], "cron_schedule string, timezone string")
    found = {s: {} for s in schedules}
    for r in due_starts(rows, int(start.timestamp()), hours).collect():
        at = start + timedelta(hours=r["hour"])
        found[r["cron_schedule"]][at.day, at.hour] = r["starts"]
    return found


DAYS_OF_JANUARY_2026 = {
    "0 0 9 L * ?": {31}, "0 0 9 L-2 * ?": {29}, "0 0 9 LW * ?": {30}, "0 0 9 1W * ?": {1}, "0 0 9 4W * ?": {5}, "0 0 9 3W * ?": {2},
    "0 0 9 ? * 6L": {30}, "0 0 9 ? * fri#2": {9}, "0 0 9 ? * MON-TUE": {5, 6, 12, 13, 19, 20, 26, 27}, "0 0 9 ? * L": {3, 10, 17, 24, 31},
    "0 0 9 ? * SAT-SUN": {3, 4, 10, 11, 17, 18, 24, 25, 31}, "0 0 9 5/10 JAN ? 2026": {5, 15, 25}, "0 0 9 1 FEB ?": set(), "0 0 9 1 * ? 2027": set(),
}


def test_days_of_january_2026(spark):
    found = hours_due(spark, DAYS_OF_JANUARY_2026, "2026-01-01")
    assert {schedule: {day for day, _ in due} for schedule, due in found.items()} == DAYS_OF_JANUARY_2026


def test_times_within_a_day(spark):
    often, once = "0,30 */20 22-1 * * ?", "0 15/0 3 * * ?"
    assert hours_due(spark, [often, once], "2026-01-01", 24) == {often: {(1, h): 6 for h in (22, 23, 0, 1)}, once: {(1, 3): 1}}
    # Half an hour beside UTC, one UTC hour holds the ends of two local hours.
    assert hours_due(spark, ["0 0 6 * * ?", "0 */10 6,7 * * ?"], "2026-01-01", 24, "Asia/Kolkata") == {
        "0 0 6 * * ?": {(1, 0): 1}, "0 */10 6,7 * * ?": {(1, 0): 3, (1, 1): 6, (1, 2): 3}}


def test_clock_changes(spark):
    daily = "0 30 2 * * ?"
    assert hours_due(spark, [daily], "2026-03-29", 24, "Europe/Berlin") == {daily: {}}
    assert hours_due(spark, [daily], "2026-10-25", 24, "Europe/Berlin") == {daily: {(25, 0): 1}}
    assert hours_due(spark, [daily], "2026-10-25T01:00", 10, "Europe/Berlin") == {daily: {}}


def test_unreadable(spark):
    schedules = ["", "0 0 9 * *", "0 0 9 * * *", "0 0 9 ? * ?", "60 0 9 * * ?", "0 0 24 * * ?", "0 0 9 32 * ?", "0 0 9 ? * 8", "x", "0 0/61 9 * * ?", "0 , 9 * * ?"]
    zones = ["Mars/Base", "", "/etc", "Europe"]
    rows = [(s, "UTC") for s in schedules] + [("0 0 9 * * ?", z) for z in zones]
    jobs = spark.createDataFrame(rows, "cron_schedule string, timezone string")
    assert jobs.where(readable()).collect() == []
    assert jobs.where(f"NOT ({readable()})").count() == len(rows)


def test_load_counts_repeated_jobs(spark):
    def job(cron, zone="UTC"):
        return {"settings": {"name": "j", "format": "F", "schedule": {"quartz_cron_expression": cron, "timezone_id": zone}}}

    at = datetime(2026, 1, 1, 5, 30)
    jobs = [job("0 0/30 7 * * ?"), job("0 0/30 7 * * ?"), job("0 0 7 * * ?"), job("never"), job("0 0 7 * * ?", "Nowhere"), {"settings": {"name": "j", "format": "F"}}]
    row = (1, "https://src-a/", at, "jobs", None, 0, at, 200, json.dumps({"jobs": jobs}))
    pages = spark.createDataFrame([row], LISTING_PAGES_SCHEMA)
    capture = Capture("https://src-a/", pages.selectExpr("unix_micros(captured_at)").first()[0])
    load = cutover_job_load(pages, capture, datetime(2026, 1, 1, 5, 30, tzinfo=timezone.utc), 4).orderBy("hour_start")
    assert [tuple(r) for r in load.selectExpr("hour(hour_start)", "starts", "jobs").collect()] == [(5, 0, 0), (6, 0, 0), (7, 5, 3), (8, 0, 0)]
    assert sorted(r["cron_schedule"] for r in unreadable_schedules(pages, capture).collect()) == ["0 0 7 * * ?", "never"]
