"""What the owners' decisions mean for the lake: files to copy, and retired tables still in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.plans.catalog import catalog_tables
from snapshot_audit.plans.commits import TABLE, live_files, scan_commit_history
from snapshot_audit.plans.reviews import identity, latest_review_decisions
from snapshot_audit.sources import read_metastore_tables, read_table_reviews, read_txn_log_lines


def tables_to_migrate(metastore: DataFrame, reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """(db_name, table_name, log_complete) of the catalog tables whose current decision is 'migrate'.

    ``log_complete`` is true when the log holds every version from 0 to its
    latest, false when some are missing, and NULL for a table without a log.
    """
    decided = latest_review_decisions(reviews).where("decision = 'migrate'").select(*[F.col(c).alias(f"_{c}") for c in TABLE])
    tables = catalog_tables(metastore).select(F.col("database").alias("db_name"), F.col("table").alias("table_name"))
    wanted = tables.join(
        decided, (identity(tables["db_name"]) == decided["_db_name"]) & (identity(tables["table_name"]) == decided["_table_name"]), "left_semi"
    )
    logs = scan_commit_history(lines).groupBy(*TABLE).agg(
        ((F.min("version") == 0) & (F.count(F.lit(1)) == F.max("version") + 1)).alias("log_complete")
    )
    return wanted.join(logs, TABLE, "left")


def table_copy_manifest(metastore: DataFrame, reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Every live data file of the tables to migrate.

    Where ``log_complete`` is false, live files that only missing log versions
    name are not listed.
    """
    files = live_files(lines).join(tables_to_migrate(metastore, reviews, lines), TABLE)
    return files.select(
        F.col("db_name").alias("database"), F.col("table_name").alias("table"), "path", "size",
        F.col("version").alias("added_version"), "log_complete",
    )


def run_table_copy_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_copy_manifest(
        read_metastore_tables(spark, data_dir), read_table_reviews(spark, data_dir), read_txn_log_lines(spark, data_dir)
    )


def write_copy_manifest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the manifest to ``out_dir/files``, and to ``out_dir/incomplete`` the tables
    to migrate whose log is absent or lacks versions. Both folders must be new."""
    run_table_copy_manifest(spark, data_dir).write.parquet(f"{out_dir}/files")
    tables = tables_to_migrate(
        read_metastore_tables(spark, data_dir), read_table_reviews(spark, data_dir), read_txn_log_lines(spark, data_dir)
    )
    tables.where("log_complete IS NOT TRUE").write.parquet(f"{out_dir}/incomplete")


def copy_batches(manifest: DataFrame, batches: int = 7) -> DataFrame:
    """The tables of a copy manifest in ``batches`` batches of similar size, for as many nights.

    Tables are dealt out in turn from the largest down, so the bytes of two
    batches differ by the largest table's at most, and the same manifest always
    gives the same batches.
    """
    tables = manifest.groupBy("database", "table").agg(F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
    # One row per table, however many files the lake holds.
    place = F.row_number().over(Window.orderBy(F.desc("bytes"), "database", "table"))
    return tables.select("database", "table", ((place - 1) % batches + 1).cast("int").alias("batch"), "files", "bytes")


def run_copy_batches(spark: SparkSession, data_dir: str, batches: int = 7) -> DataFrame:
    return copy_batches(run_table_copy_manifest(spark, data_dir), batches)


def write_copy_batches(spark: SparkSession, data_dir: str, out_dir: str, batches: int = 7) -> None:
    """Write the manifest's files to the new folder ``out_dir``, one sub-folder per batch."""
    manifest = run_table_copy_manifest(spark, data_dir)
    dealt = copy_batches(manifest, batches).select("database", "table", "batch")
    manifest.join(dealt, ["database", "table"]).write.partitionBy("batch").parquet(out_dir)


def retired_tables_in_use(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Tables to retire that have commits later than that decision.

    Log names are trimmed and lower-cased like the names in reviews; logs whose
    names become equal count as one table.
    """
    retired = latest_review_decisions(reviews).where("decision = 'retire'").select(*TABLE, F.col("reviewed_at").alias("decided_at"))
    commits = history.select(*[identity(F.col(c)).alias(c) for c in TABLE], "commit_ts", "user_name")
    return commits.join(retired, TABLE).where("commit_ts > decided_at").groupBy(*TABLE, "decided_at").agg(
        F.count(F.lit(1)).alias("commits_after"),
        F.count_distinct("user_name").alias("writers"),
        F.max("commit_ts").alias("last_commit_ts"),
    )


def run_retired_tables_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return retired_tables_in_use(read_table_reviews(spark, data_dir), scan_commit_history(read_txn_log_lines(spark, data_dir)))
