"""Metastore reports: which tables exist, their format, owner and last use.

The metastore listing, the extended table descriptions and the commit
history are three tables joined by exact (database, table) names: a handful
of aggregates and equi-joins, however many tables the lake holds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.plans.captures import SOURCE_PREFIX, resolve_capture
from snapshot_audit.plans.commits import scan_commit_history, table_last_commit
from snapshot_audit.plans.listings import normalized
from snapshot_audit.sources import (
    read_listing_pages,
    read_metastore_tables,
    read_table_descriptions,
    read_txn_log_lines,
)

TABLE = ["db_name", "table_name"]
STALE_CUTOFF = datetime(2026, 8, 1, tzinfo=timezone.utc)


def _on_catalog(catalog: DataFrame, other: DataFrame) -> list:
    return [catalog["database"] == other["db_name"], catalog["table"] == other["table_name"]]


def catalog_tables(metastore: DataFrame) -> DataFrame:
    """Distinct non-temporary tables of every database, with database.table."""
    t = metastore.where(~F.col("is_temporary")).select(
        F.col("db_name").alias("database"), F.col("table_name").alias("table")
    ).distinct()
    return t.select("database", "table", F.concat_ws(".", "database", "table").alias("full_name"))


def run_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_tables(read_metastore_tables(spark, data_dir))


def detail_value(descriptions: DataFrame, key: str, alias: str) -> DataFrame:
    """(db_name, table_name, alias): data_type of the table's first row named ``key``."""
    rows = descriptions.where(F.col("col_name") == key)
    return rows.groupBy(*TABLE).agg(F.min_by("data_type", "pos").alias(alias))


def table_format(descriptions: DataFrame) -> DataFrame:
    """Provider of each described table (first Provider row) and whether it is Delta.

    A user column named Provider comes before the detail section, so its type
    wins and the table reads as not Delta, as the metastore crawl always did.
    """
    p = detail_value(descriptions, "Provider", "provider")
    return p.select(*TABLE, "provider", F.col("provider").eqNullSafe("delta").alias("delta_format"))


def run_table_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_format(read_table_descriptions(spark, data_dir))


def last_used_report(metastore: DataFrame, descriptions: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per described non-temporary table: Delta or not, and the time of its
    latest commit (report text; 'UNKNOWN' for non-Delta tables, NULL without commits)."""
    cat = catalog_tables(metastore)
    fmt = table_format(descriptions)
    last = table_last_commit(scan_commit_history(lines))
    joined = cat.join(fmt, _on_catalog(cat, fmt)).join(last, _on_catalog(cat, last), "left")
    return joined.select(
        cat["database"],
        cat["table"],
        fmt["delta_format"],
        F.when(fmt["delta_format"], last["last_used_timestamp"]).otherwise(F.lit("UNKNOWN"))
        .alias("last_used_timestamp"),
    )


def run_last_used_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_used_report(
        read_metastore_tables(spark, data_dir),
        read_table_descriptions(spark, data_dir),
        read_txn_log_lines(spark, data_dir),
    )


def write_last_used_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the report to the new folder ``out_path``."""
    run_last_used_report(spark, data_dir).write.parquet(out_path)


def stale_tables(metastore: DataFrame, descriptions: DataFrame, lines: DataFrame,
                 cutoff: datetime = STALE_CUTOFF) -> DataFrame:
    """Delta tables with no commit since ``cutoff``: last commit and whole idle days."""
    cut = F.lit(cutoff).cast("timestamp")
    cat = catalog_tables(metastore)
    fmt = table_format(descriptions).where(F.col("delta_format"))
    last = table_last_commit(scan_commit_history(lines))
    joined = cat.join(fmt, _on_catalog(cat, fmt)).join(last, _on_catalog(cat, last), "left")
    idle = F.floor((F.unix_micros(cut) - F.unix_micros(last["last_commit_ts"])) / F.lit(86_400_000_000))
    return joined.where(last["last_commit_ts"].isNull() | (last["last_commit_ts"] < cut)).select(
        cat["database"], cat["table"], last["last_commit_ts"], idle.cast("bigint").alias("idle_days")
    )


def run_stale_tables(spark: SparkSession, data_dir: str, cutoff: datetime = STALE_CUTOFF) -> DataFrame:
    return stale_tables(
        read_metastore_tables(spark, data_dir),
        read_table_descriptions(spark, data_dir),
        read_txn_log_lines(spark, data_dir),
        cutoff,
    )


def provider_mix(metastore: DataFrame, descriptions: DataFrame) -> DataFrame:
    cat = catalog_tables(metastore)
    fmt = table_format(descriptions)
    joined = cat.join(fmt, _on_catalog(cat, fmt), "left")
    provider = F.coalesce(fmt["provider"], F.lit("none"))
    return joined.groupBy(cat["database"], provider.alias("provider")).agg(F.count(F.lit(1)).alias("tables"))


def run_provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_mix(read_metastore_tables(spark, data_dir), read_table_descriptions(spark, data_dir))


def dropped_from_report(metastore: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Catalog tables the last-used report leaves out, and why."""
    cat = catalog_tables(metastore)
    fmt = table_format(descriptions)
    described = descriptions.select(*TABLE).distinct()
    ttype = detail_value(descriptions, "Type", "table_type")
    out = (
        cat.join(fmt, _on_catalog(cat, fmt), "left_anti")
        .join(described.withColumn("_d", F.lit(True)), _on_catalog(cat, described), "left")
        .join(ttype, _on_catalog(cat, ttype), "left")
    )
    return out.select(
        cat["database"],
        cat["table"],
        F.when(F.col("_d").isNull(), F.lit("not_described")).otherwise(F.lit("no_provider")).alias("reason"),
        ttype["table_type"],
    )


def run_dropped_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropped_from_report(read_metastore_tables(spark, data_dir), read_table_descriptions(spark, data_dir))


def table_schema_inventory(descriptions: DataFrame) -> DataFrame:
    """Column count and sorted distinct column types of every described table.

    A table's columns are its rows before the first row with an empty
    col_name. Copies of a row (same pos) count once.
    """
    d = descriptions.select(*TABLE, "pos", "col_name", "data_type").dropDuplicates([*TABLE, "pos"])
    first_empty = d.where(F.col("col_name") == "").groupBy(*TABLE).agg(F.min("pos").alias("_end"))
    j = d.join(first_empty, TABLE, "left")
    is_col = F.col("_end").isNull() | (F.col("pos") < F.col("_end"))
    return j.groupBy(*TABLE).agg(
        F.count(F.when(is_col, F.col("pos"))).cast("int").alias("columns"),
        F.array_sort(F.collect_set(F.when(is_col, F.col("data_type")))).alias("types"),
    )


def run_table_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_schema_inventory(read_table_descriptions(spark, data_dir))


def orphan_logs(metastore: DataFrame, lines: DataFrame) -> DataFrame:
    """Tables with a commit history that the metastore no longer lists."""
    last = table_last_commit(scan_commit_history(lines))
    cat = catalog_tables(metastore)
    return last.join(cat, _on_catalog(cat, last), "left_anti").select(*TABLE, "commits", "last_commit_ts")


def run_orphan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_logs(read_metastore_tables(spark, data_dir), read_txn_log_lines(spark, data_dir))


def table_owner_status(descriptions: DataFrame, pages: DataFrame, capture) -> DataFrame:
    """Owner of every described table and whether it is an active user of a capture."""
    owners = detail_value(descriptions, "Owner", "owner")
    users = normalized(pages, "users", captures=[capture]).groupBy("userName").agg(
        F.max(F.coalesce(F.col("active"), F.lit(False))).alias("any_active")
    )
    j = owners.join(users, owners["owner"] == users["userName"], "left")
    status = (
        F.when(F.col("any_active"), F.lit("active"))
        .when(F.col("userName").isNotNull(), F.lit("inactive"))
        .otherwise(F.lit("unknown"))
    )
    return j.select(*TABLE, "owner", status.alias("owner_status"))


def run_table_owner_status(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return table_owner_status(
        read_table_descriptions(spark, data_dir), pages, resolve_capture(pages, workspace, SOURCE_PREFIX)
    )
