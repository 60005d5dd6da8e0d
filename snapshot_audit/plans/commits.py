"""Commit history of the lake's tables, read from their transaction log lines.

A commit is a log file named with exactly 20 digits and ``.json`` directly
inside a ``_delta_log`` folder; the two path segments before that folder name
the database and the table, the digits the version. Each line is one JSON
action (commitInfo, add, remove, metaData, protocol, txn). Files can appear
more than once with identical lines, a file may lack its commitInfo line,
versions may skip numbers and timestamps may go backwards.

Every line is parsed once with a declared schema that names only the fields
these reports read; grouping by (table, version) collapses copies of a file
map-side. Reports that need the previous commit of a table use
``with_previous``, so the largest table's log is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.functions.text import report_text
from snapshot_audit.operators.partitioning import spread_small_input
from snapshot_audit.operators.scalar import attach_scalars
from snapshot_audit.operators.sequence import with_previous
from snapshot_audit.sources import read_txn_log_lines


# The log actions and fields the reports read; everything else is skipped.
ACTION_SCHEMA = (
    "commitInfo struct<timestamp: bigint, userName: string, operation: string>, "
    "add struct<path: string, size: bigint, stats: string>, "
    "remove struct<path: string>"
)
TABLE = ["db_name", "table_name"]


def commit_lines(lines: DataFrame) -> DataFrame:
    """Lines of commit files with db_name, table_name, version and the parsed action.

    The path is split on '/' instead of matched with one long regular
    expression: the last part must be 20 digits and '.json', the one before
    it '_delta_log', and the two before that name the database and table.
    """
    parts = F.split(F.col("log_file"), "/")
    n = F.size(parts)
    name = F.element_at(parts, -1)
    is_commit = (n >= 4) & (F.element_at(parts, -2) == "_delta_log") & name.rlike(r"^[0-9]{20}\.json$")
    located = spread_small_input(lines.where(is_commit))
    parts = F.split(F.col("log_file"), "/")
    return located.select(
        F.element_at(parts, -4).alias("db_name"),
        F.element_at(parts, -3).alias("table_name"),
        F.substring(F.element_at(parts, -1), 1, 20).cast("bigint").alias("version"),
        "log_file",
        "line_no",
        "file_modified_at",
        F.from_json("line", ACTION_SCHEMA).alias("a"),
    )


def commit_files(lines: DataFrame) -> DataFrame:
    """One row per commit: the first commitInfo line and the file time.

    Columns: db_name, table_name, version, has_commit_info, info_ms (epoch
    milliseconds of commitInfo), operation, user_name, file_modified_at, and
    info_line, the line that the commitInfo was taken from.
    """
    cl = commit_lines(lines)
    info = F.col("a.commitInfo")
    first_info = F.min_by(
        F.struct(info["timestamp"].alias("ms"), info["operation"].alias("op"), info["userName"].alias("user")),
        F.when(info.isNotNull(), F.col("line_no")),
    )
    agg = cl.groupBy(*TABLE, "version").agg(
        F.max(info.isNotNull()).alias("has_commit_info"),
        first_info.alias("ci"),
        F.min(F.when(info.isNotNull(), F.col("line_no"))).alias("info_line"),
        F.max("file_modified_at").alias("file_modified_at"),
    )
    return agg.select(
        *TABLE,
        "version",
        "has_commit_info",
        F.col("ci.ms").alias("info_ms"),
        F.col("ci.op").alias("operation"),
        F.col("ci.user").alias("user_name"),
        "file_modified_at",
        "info_line",
    )


def commit_time(info_ms: Column, file_modified_at: Column) -> Column:
    """commitInfo time, else the file's modification time cut to the millisecond."""
    return F.coalesce(F.timestamp_millis(info_ms), F.date_trunc("millisecond", file_modified_at))


def scan_commit_history(lines: DataFrame) -> DataFrame:
    """One row per table version: commit_ts, operation and user_name."""
    files = commit_files(lines)
    return files.select(
        *TABLE,
        "version",
        commit_time(F.col("info_ms"), F.col("file_modified_at")).alias("commit_ts"),
        "operation",
        "user_name",
    )


def run_scan_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_commit_history(read_txn_log_lines(spark, data_dir))


def write_commit_history(lines: DataFrame, out_path: str) -> None:
    """Write the history table to the new folder ``out_path``, partitioned by database."""
    scan_commit_history(lines).write.partitionBy("db_name").parquet(out_path)


# -- per-table summaries -----------------------------------------------------


def table_last_commit(history: DataFrame) -> DataFrame:
    """Latest commit time per table (also as report text) and its commit count."""
    agg = history.groupBy(*TABLE).agg(
        F.max("commit_ts").alias("last_commit_ts"), F.count(F.lit(1)).alias("commits")
    )
    return agg.select(
        *TABLE, "last_commit_ts", report_text(F.col("last_commit_ts")).alias("last_used_timestamp"), "commits"
    )


def run_table_last_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_last_commit(scan_commit_history(read_txn_log_lines(spark, data_dir)))


def commit_activity_daily(history: DataFrame) -> DataFrame:
    day = F.to_date(F.col("commit_ts"))
    return history.groupBy(*TABLE, day.alias("day"), "operation").agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
    )


def run_commit_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_activity_daily(scan_commit_history(read_txn_log_lines(spark, data_dir)))


def top_active_tables(history: DataFrame, k: int = 20) -> DataFrame:
    """The k tables with the most commits, ranked, with their share of all commits.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition; only the k winners are ranked.
    """
    per_table = history.groupBy(*TABLE).agg(F.count(F.lit(1)).alias("commits"))
    order = [F.col("commits").desc(), F.col("db_name").asc(), F.col("table_name").asc()]
    top = per_table.orderBy(*order).limit(k)
    total = history.agg(F.count(F.lit(1)).alias("total"))
    ranked = attach_scalars(top, total).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *TABLE,
        "commits",
        (F.col("commits") / F.col("total")).cast("double").alias("share"),
    )
    return ranked


def run_top_active_tables(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_active_tables(scan_commit_history(read_txn_log_lines(spark, data_dir)), k)


def writer_activity(history: DataFrame) -> DataFrame:
    week = F.to_date(F.date_trunc("week", F.col("commit_ts")))
    return history.groupBy("user_name", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct(F.col("db_name"), F.col("table_name")).alias("tables"),
    )


def run_writer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return writer_activity(scan_commit_history(read_txn_log_lines(spark, data_dir)))


def operation_mix(history: DataFrame) -> DataFrame:
    return history.groupBy("db_name", "operation").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("table_name").alias("tables"),
    )


def run_operation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return operation_mix(scan_commit_history(read_txn_log_lines(spark, data_dir)))


# -- version order -------------------------------------------------------------


def history_with_previous(history: DataFrame) -> DataFrame:
    return with_previous(history, TABLE, "version", ["commit_ts"])


def commit_version_gaps(history: DataFrame) -> DataFrame:
    """Maximal runs of versions missing between a table's first and last version."""
    h = with_previous(history.select(*TABLE, "version"), TABLE, "version", [])
    gap = F.col("version") - F.col("previous_version")
    return h.where(gap > 1).select(
        *TABLE,
        (F.col("previous_version") + 1).alias("gap_start"),
        (F.col("version") - 1).alias("gap_end"),
        (gap - 1).alias("missing"),
    )


def run_commit_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_version_gaps(scan_commit_history(read_txn_log_lines(spark, data_dir)))


def commit_clock_skew(history: DataFrame) -> DataFrame:
    """Commits whose time is earlier than the previous logged version's."""
    h = history_with_previous(history.select(*TABLE, "version", "commit_ts"))
    skew = F.unix_millis(F.col("previous_commit_ts")) - F.unix_millis(F.col("commit_ts"))
    return h.where(F.col("commit_ts") < F.col("previous_commit_ts")).select(
        *TABLE,
        "version",
        "commit_ts",
        "previous_version",
        F.col("previous_commit_ts").alias("previous_ts"),
        skew.cast("bigint").alias("skew_ms"),
    )


def run_commit_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_clock_skew(scan_commit_history(read_txn_log_lines(spark, data_dir)))


def commit_interval_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the time between consecutive commits.

    ``percentile_approx`` keeps a mergeable quantile sketch per table, built
    map-side; ``accuracy`` 10000 bounds the rank error by n/10000, inside the
    allowed max(1, n/100), and the answer is always one of the intervals.
    """
    h = history_with_previous(history.select(*TABLE, "version", "commit_ts"))
    interval = (F.unix_micros(F.col("commit_ts")) - F.unix_micros(F.col("previous_commit_ts"))) / F.lit(1e6)
    iv = h.where(F.col("previous_version").isNotNull()).select(*TABLE, interval.alias("s"))
    q = iv.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile_approx("s", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        *TABLE, "intervals", F.col("q")[0].cast("double").alias("p50_s"), F.col("q")[1].cast("double").alias("p95_s")
    )


def run_commit_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_interval_quantiles(scan_commit_history(read_txn_log_lines(spark, data_dir)))


# -- file-level reports ----------------------------------------------------------


def commit_file_lag(lines: DataFrame) -> DataFrame:
    """Per table, smallest and largest lag (whole seconds, floor) between commitInfo
    time and the log file's modification time."""
    files = commit_files(lines).where(F.col("has_commit_info") & F.col("info_ms").isNotNull())
    lag_us = F.unix_micros(F.col("file_modified_at")) - F.col("info_ms") * 1000
    lag_s = F.floor(lag_us / F.lit(1000000)).cast("bigint")
    return files.groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("files"), F.min(lag_s).alias("min_lag_s"), F.max(lag_s).alias("max_lag_s")
    )


def run_commit_file_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_file_lag(read_txn_log_lines(spark, data_dir))


def file_actions(lines: DataFrame) -> DataFrame:
    """add / remove actions of commit files, one per (file, line): copies collapse."""
    cl = commit_lines(lines).where(F.col("a.add").isNotNull() | F.col("a.remove").isNotNull())
    one = cl.select(
        *TABLE,
        "version",
        "log_file",
        "line_no",
        F.col("a.add").isNotNull().alias("is_add"),
        F.coalesce(F.col("a.add.path"), F.col("a.remove.path")).alias("path"),
        F.col("a.add.size").alias("size"),
        F.get_json_object(F.col("a.add.stats"), "$.numRecords").cast("bigint").alias("num_records"),
    )
    return one.dropDuplicates(["log_file", "line_no"])


def table_write_volume(lines: DataFrame) -> DataFrame:
    """Files, bytes and rows added and files removed per table and month."""
    history = scan_commit_history(lines)
    per_commit = file_actions(lines).groupBy(*TABLE, "version").agg(
        F.count_if(F.col("is_add")).alias("files_added"),
        F.sum(F.when(F.col("is_add"), F.col("size"))).alias("bytes_added"),
        F.sum(F.when(F.col("is_add"), F.col("num_records"))).alias("rows_added"),
        F.count_if(~F.col("is_add")).alias("files_removed"),
    )
    month = F.to_date(F.date_trunc("month", F.col("commit_ts")))
    joined = history.select(*TABLE, "version", month.alias("month")).join(per_commit, [*TABLE, "version"], "left")
    return joined.groupBy(*TABLE, "month").agg(
        F.coalesce(F.sum("files_added"), F.lit(0)).cast("bigint").alias("files_added"),
        F.coalesce(F.sum("bytes_added"), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.sum("rows_added").cast("bigint").alias("rows_added"),
        F.coalesce(F.sum("files_removed"), F.lit(0)).cast("bigint").alias("files_removed"),
    )


def run_table_write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_write_volume(read_txn_log_lines(spark, data_dir))


def live_files(lines: DataFrame) -> DataFrame:
    """(db_name, table_name, path, size, version) of the data files that each table's log leaves live.

    The last action on a path decides: highest version first, and within one
    version an add beats a remove. One aggregate by (table, path) picks it;
    no per-table state is held in one place. ``version`` is that of the last add.
    """
    actions = file_actions(lines)
    last = actions.groupBy(*TABLE, "path").agg(
        F.max(F.struct("version", F.col("is_add").cast("int").alias("add"), "size")).alias("w")
    )
    return last.where(F.col("w.add") == 1).select(*TABLE, "path", "w.size", "w.version")


def live_files_snapshot(lines: DataFrame) -> DataFrame:
    """Number and total size of each table's live data files at its latest logged version."""
    live = live_files(lines).groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("live_files"), F.sum("size").alias("live_bytes")
    )
    latest = scan_commit_history(lines).groupBy(*TABLE).agg(F.max("version").alias("latest_version"))
    return latest.join(live, TABLE, "left").select(
        *TABLE,
        "latest_version",
        F.coalesce(F.col("live_files"), F.lit(0)).cast("bigint").alias("live_files"),
        F.coalesce(F.col("live_bytes"), F.lit(0)).cast("bigint").alias("live_bytes"),
    )


def run_live_files_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_files_snapshot(read_txn_log_lines(spark, data_dir))


# -- writers -----------------------------------------------------------------------


def approx_top_writers(history: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Writers with at least ``threshold`` of all commits, with their commit counts.

    Counting per writer is one partially aggregated shuffle, so the counts are
    exact: they satisfy any stated error bound and the cut is exact too.
    """
    per_user = history.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = history.agg(F.count(F.lit(1)).alias("total"))
    return (
        attach_scalars(per_user, total)
        .where(F.col("n") >= F.col("total") * threshold)
        .select("user_name", F.col("n").cast("double").alias("estimated_commits"))
    )


def run_approx_top_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_writers(scan_commit_history(read_txn_log_lines(spark, data_dir)))


# -- anomalies -------------------------------------------------------------------------


def commit_rate_anomalies(history: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Days on which a table committed far more often than usual, and silences far longer than usual.

    Both patterns are learned from the table's own log. For a 'burst', ``amount``
    is the day's commits, compared with all days between the table's first and
    last commit. For a 'silence', it is the number of days without a commit from
    ``day`` on, compared with what followed the table's other active days; the
    last silence ends with the whole log. ``z_score`` is the distance from the
    mean in standard deviations after taking one off the amount, since a lone
    commit or a single day off is no departure. A table has one row per active
    day here, however many commits it has.
    """
    daily = history.groupBy(*TABLE, F.to_date("commit_ts").alias("day")).agg(F.count(F.lit(1)).alias("commits"))
    daily = attach_scalars(daily, history.agg(F.date_add(F.max(F.to_date("commit_ts")), 1).alias("end")))
    table = Window.partitionBy(*TABLE)
    following = F.coalesce(F.lead("day").over(table.orderBy("day")), F.col("end"))
    days = daily.withColumn("silent", (F.datediff(following, "day") - 1).cast("bigint"))

    def departure(change: str, day, amount: str, n):
        mean = F.sum(amount).over(table) / n
        variance = F.sum(F.col(amount) * F.col(amount)).over(table) / n - mean * mean
        return F.struct(
            F.lit(change).alias("change"), day.alias("day"), F.col(amount).alias("amount"),
            mean.cast("double").alias("mean"), F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev"),
        )

    span = F.datediff(F.max("day").over(table), F.min("day").over(table)) + 1
    both = days.select(
        *TABLE,
        departure("burst", F.col("day"), "commits", span).alias("b"),
        departure("silence", F.date_add("day", 1), "silent", F.count("day").over(table)).alias("s"),
    )
    found = both.select(*TABLE, F.inline(F.array("b", "s"))).where("stddev > 0")
    return found.withColumn("z_score", (F.col("amount") - 1 - F.col("mean")) / F.col("stddev")).where(F.col("z_score") > z_threshold)


def run_commit_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_rate_anomalies(scan_commit_history(read_txn_log_lines(spark, data_dir)))
