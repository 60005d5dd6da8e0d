"""How many scheduled jobs start in each hour, to find a quiet time for switching workspaces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.cron import date_labels_sql, schedule_fields_sql
from snapshot_audit.plans.captures import SOURCE_PREFIX, Capture, resolve_capture
from snapshot_audit.plans.listings import normalized
from snapshot_audit.sources import read_listing_pages

HOUR_S = 3600
DAY_S = 24 * HOUR_S
#: The timezone if Spark can read it, else NULL.
ZONE = "if(timezone RLIKE '^[A-Za-z][A-Za-z0-9_+/-]*$' AND try_cast(concat('2000-01-01 00:00:00 ', timezone) AS TIMESTAMP) IS NOT NULL, timezone, NULL)"


def scheduled_jobs(pages: DataFrame, capture: Capture) -> DataFrame:
    """The capture's jobs that have a schedule and a timezone."""
    return normalized(pages, "jobs", [capture]).where("cron_schedule IS NOT NULL AND timezone IS NOT NULL")


def readable() -> str:
    """SQL text: whether both schedule and timezone can be read."""
    return f"({ZONE}) IS NOT NULL AND size({schedule_fields_sql('cron_schedule')}) = 1"


def local_hours(zones: DataFrame, start_s: int, hours: int) -> DataFrame:
    """What clocks show during each UTC hour: (zone, hour, local_hour, date, labels, open_minutes).

    ``open_minutes`` has a bit per minute of the local hour that falls into the
    UTC hour and is there for the first time; a clock set back repeats some. The
    day before ``start_s`` is looked at for such repeats only.
    """
    utc_s = F.explode(F.sequence(F.lit(start_s - DAY_S), F.lit(start_s + hours * HOUR_S - 60), F.lit(60)))
    minutes = zones.select("zone", utc_s.alias("utc_s"))
    local_s = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds("utc_s"), F.col("zone")))
    first = minutes.groupBy("zone", local_s.alias("local_s")).agg(F.min("utc_s").alias("utc_s")).where(F.col("utc_s") >= start_s)
    shown = first.groupBy(
        "zone",
        F.expr(f"CAST((utc_s - {start_s}) DIV {HOUR_S} AS INT)").alias("hour"),
        F.expr(f"CAST(local_s DIV {HOUR_S} % 24 AS INT)").alias("local_hour"),
        F.expr(f"date_from_unix_date(CAST(local_s DIV {DAY_S} AS INT))").alias("date"),
    ).agg(F.expr("bit_or(shiftleft(1L, CAST(local_s DIV 60 % 60 AS INT)))").alias("open_minutes"))
    return shown.withColumn("labels", F.expr(date_labels_sql("date")))


def due_starts(schedules: DataFrame, start_s: int, hours: int) -> DataFrame:
    """``schedules`` (cron_schedule, timezone, copies; distinct) with ``hour`` and ``starts`` for every hour in which they start.

    Local times that a clock change skips give no start, repeated ones start the
    first time. Every schedule is parsed once and meets only the hours it names.
    """
    in_zone = schedules.withColumn("zone", F.expr(ZONE)).where("zone IS NOT NULL")
    # Unnesting the parsed schedule names it once, so that it is parsed once.
    parsed = in_zone.select("*", F.expr(f"inline({schedule_fields_sql('cron_schedule')})"))
    wanted = parsed.select(
        *schedules.columns, "zone", "days", "months", "years", F.explode("hours").alias("local_hour"), F.size("seconds").alias("per_minute"),
        F.expr("aggregate(minutes, 0L, (bits, m) -> bits | shiftleft(1L, m))").alias("due_minutes"),
    )
    clock = local_hours(in_zone.select("zone").distinct(), start_s, hours)
    due = wanted.join(clock, ["zone", "local_hour"]).where(
        "arrays_overlap(days, labels) AND array_contains(months, month(date)) AND array_contains(years, year(date))"
    )
    starts = F.expr("per_minute * bit_count(due_minutes & open_minutes)")
    return due.groupBy(*schedules.columns, "hour").agg(F.sum(starts).alias("starts")).where("starts > 0")


def cutover_job_load(pages: DataFrame, capture: Capture, start: datetime, hours: int = 168) -> DataFrame:
    """Starts and starting jobs in each of ``hours`` UTC hours from the hour of ``start`` on.

    Equal schedules are counted before they are worked out, once each. Schedules
    and timezones that can't be read give no starts; ``unreadable_schedules`` lists them.
    """
    start_s = int(start.timestamp()) // HOUR_S * HOUR_S
    schedules = scheduled_jobs(pages, capture).groupBy("cron_schedule", "timezone").agg(F.count(F.lit(1)).alias("copies"))
    due = due_starts(schedules, start_s, hours)
    load = due.groupBy("hour").agg(F.sum(F.col("starts") * F.col("copies")).alias("starts"), F.sum("copies").alias("jobs"))
    grid = pages.sparkSession.range(hours).select(F.col("id").cast("int").alias("hour"))
    return grid.join(load, "hour", "left").select(
        F.timestamp_seconds(F.lit(start_s) + F.col("hour") * HOUR_S).alias("hour_start"),
        F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"),
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
    )


def unreadable_schedules(pages: DataFrame, capture: Capture) -> DataFrame:
    """Jobs (normalized rows) whose schedule or timezone can't be read."""
    return scheduled_jobs(pages, capture).where(f"NOT ({readable()})")


def write_unreadable_schedules(pages: DataFrame, capture: Capture, out_path: str) -> None:
    """Write the jobs whose schedule or timezone can't be read to the new folder ``out_path``."""
    unreadable_schedules(pages, capture).write.parquet(out_path)


def run_cutover_job_load(spark: SparkSession, data_dir: str, workspace: str | None = None,
                         start: datetime | None = None, hours: int = 168) -> DataFrame:
    """Load of the workspace's latest capture (default: the source), from the latest capture time of all on."""
    pages = read_listing_pages(spark, data_dir)
    if start is None:
        start = datetime.fromtimestamp(pages.agg(F.max(F.unix_seconds("captured_at"))).first()[0], timezone.utc)
    return cutover_job_load(pages, resolve_capture(pages, workspace, SOURCE_PREFIX), start, hours)
