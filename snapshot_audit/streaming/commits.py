"""Streaming commit reports over transaction log lines.

Lines arrive in any order: a commit file's lines may come in different
micro-batches, files repeat, and old commits arrive after newer ones. Each
batch appends what it learned of every commit file to one table, split by a
hash of the lake table's name. Parts of a file merge whatever their order, so
late and repeated lines are never dropped or counted twice.

After a batch only the lake tables that it touched are summarised again, from
their own slices of that table. Their new rows are appended to the result, and
readers take each table's latest ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.plans.commits import TABLE, commit_files, commit_time, table_last_commit
from snapshot_audit.sources.tables import TXN_LOG_LINES_SCHEMA, table_path
from snapshot_audit.streaming.common import (
    latest_results,
    read_batches,
    run_to_end,
    state_root,
    stream_input,
    write_batch,
)

FILE_SCHEMA = (
    "db_name string, table_name string, version bigint, has_commit_info boolean, info_ms bigint, "
    "operation string, user_name string, file_modified_at timestamp, info_line int, slice int"
)
SLICES = 32


def hourly_commits(history: DataFrame) -> DataFrame:
    """Commits per table and UTC hour."""
    hour = F.window("commit_ts", "1 hour").start.alias("window_start")
    return history.groupBy(*TABLE, hour).agg(F.count(F.lit(1)).alias("commits"))


# Each result: how it is made from commits, and its columns.
RESULTS = {
    "last_commit": (
        table_last_commit,
        "db_name string, table_name string, last_commit_ts timestamp, last_used_timestamp string, commits bigint",
    ),
    "hourly_commits": (
        hourly_commits,
        "db_name string, table_name string, window_start timestamp, commits bigint",
    ),
}


def seen_history(files: DataFrame) -> DataFrame:
    """Commits (table, version, commit_ts) from the parts of commit files seen so far."""
    merged = files.groupBy(*TABLE, "version").agg(
        F.min_by("info_ms", "info_line").alias("info_ms"), F.max("file_modified_at").alias("file_modified_at")
    )
    return merged.select(*TABLE, "version", commit_time(F.col("info_ms"), F.col("file_modified_at")).alias("commit_ts"))


def add_lines(lines: DataFrame, batch_id: int, root: str, result: str) -> None:
    """Add one micro-batch of log lines and renew ``result`` for the tables it touches."""
    spark = lines.sparkSession
    files = commit_files(lines).withColumn("slice", F.pmod(F.xxhash64(*TABLE), F.lit(SLICES)).cast("int"))
    write_batch(files.repartition("slice"), f"{root}/files", batch_id, ("slice",))
    touched = read_batches(spark, f"{root}/files", FILE_SCHEMA, batch_id).select("slice", *TABLE).distinct()
    # At most SLICES numbers; as literals they keep the scan to those folders.
    slices = [row["slice"] for row in touched.select("slice").distinct().collect()]
    known = read_batches(spark, f"{root}/files", FILE_SCHEMA).where(F.col("slice").isin(slices))
    write_batch(RESULTS[result][0](seen_history(known.join(touched, TABLE, "left_semi"))), f"{root}/{result}", batch_id)


def start_commit_stream(spark: SparkSession, source_path: str, root: str, result: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start the stream that keeps ``result`` (a key of RESULTS) current under ``root``."""
    lines = stream_input(spark, source_path, TXN_LOG_LINES_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        lambda batch, batch_id: add_lines(batch, batch_id, root, result)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_result(spark: SparkSession, root: str, result: str) -> DataFrame:
    """The result as the last completed batch left it."""
    return latest_results(read_batches(spark, f"{root}/{result}", RESULTS[result][1]), TABLE)


def _run(spark: SparkSession, data_dir: str, state_dir: str | None, result: str) -> DataFrame:
    root = state_root(spark, f"stream_{result}", data_dir, state_dir)
    run_to_end(start_commit_stream(spark, table_path(data_dir, "txn_log_lines"), root, result))
    return current_result(spark, root, result)


def stream_last_commit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add all lines that arrived since the last run; return each table's latest commit."""
    return _run(spark, data_dir, state_dir, "last_commit")


def stream_hourly_commits(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add all lines that arrived since the last run; return commits per table and UTC hour."""
    return _run(spark, data_dir, state_dir, "hourly_commits")
