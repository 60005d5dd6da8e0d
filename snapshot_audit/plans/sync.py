"""Instance pool sync: create configurations, exported documents and create plans.

Nothing here sends a request. The plan is a table of request bodies that an
operator (or a separate, audited job) can replay against the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.functions.json import vstr
from snapshot_audit.plans.captures import SOURCE_PREFIX, Capture, resolve_capture, resolve_sides
from snapshot_audit.plans.kinds import INSTANCE_POOLS
from snapshot_audit.plans.listings import listing_records, normalized
from snapshot_audit.sources import read_listing_pages

CAP = ["workspace", "captured_at"]


def pool_config(rec: Column) -> Column:
    """The create configuration of a pool record: six fields, NULLs kept, in API order."""
    return F.struct(
        vstr(rec, "instance_pool_name").alias("instance_pool_name"),
        vstr(rec, "node_type_id").alias("node_type_id"),
        vstr(rec, "min_idle_instances", "bigint").alias("min_idle_instances"),
        vstr(rec, "idle_instance_autotermination_minutes", "bigint").alias("idle_instance_autotermination_minutes"),
        F.struct(vstr(rec, "azure_attributes.availability").alias("availability")).alias("azure_attributes"),
        vstr(rec, "enable_elastic_disk", "boolean").alias("enable_elastic_disk"),
    )


def config_json(config: Column) -> Column:
    """JSON of a config with every key present (explicit nulls)."""
    return F.to_json(config, {"ignoreNullFields": "false"})


def pool_create_configs(pages: DataFrame, captures: list[Capture] | None = None) -> DataFrame:
    """(workspace, captured_at, config) for every pool record passing the strict check."""
    recs = listing_records(pages, ["instance_pools"], captures)
    good = recs.where(INSTANCE_POOLS.check.failure("rec").isNull())
    return good.select(*CAP, pool_config(F.col("rec")).alias("config"))


def run_pool_create_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_create_configs(read_listing_pages(spark, data_dir))


def export_pool_configs(pages: DataFrame, source: Capture) -> DataFrame:
    """(file_name, config_json) for every source pool: '<pool name>.json'."""
    cfg = pool_create_configs(pages, [source])
    return cfg.select(
        F.concat(F.col("config.instance_pool_name"), F.lit(".json")).alias("file_name"),
        config_json(F.col("config")).alias("config_json"),
    )


def run_export_pool_configs(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return export_pool_configs(pages, resolve_capture(pages, source, SOURCE_PREFIX))


def pool_config_files(configs: DataFrame) -> DataFrame:
    """``configs`` with a distinct ``file`` for each row.

    A ``/`` in a name is written ``%2F`` and a ``%`` as ``%25``; a pool without
    name gets ``%unnamed.json``. Of pools with equal names the first, in order of
    their JSON, keeps the name and the others end in ``%copy2.json`` and so on.
    """
    name = F.regexp_replace(F.regexp_replace("file_name", "%", "%25"), "/", "%2F")
    named = configs.withColumn("file", F.coalesce(name, F.lit("%unnamed.json")))
    place = F.row_number().over(Window.partitionBy("file").orderBy("config_json"))
    copy = F.concat(F.regexp_replace("file", "\\.json$", "%copy"), F.col("place").cast("string"), F.lit(".json"))
    return named.withColumn("place", place).withColumn("file", F.when(F.col("place") == 1, F.col("file")).otherwise(copy)).drop("place")


def write_pool_config_files(configs: DataFrame, out_dir: str) -> None:
    """Write every config as a JSON file of its own under ``out_dir``, named by ``pool_config_files``.

    Executors write their rows directly, so no config passes through the
    driver. ``out_dir`` is an absolute path or URI that all machines share.
    """

    def write_partition(rows):
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        for row in rows:
            with store.open_output_stream(f"{folder}/{row['file']}") as file:
                file.write(row["config_json"].encode())

    pool_config_files(configs).select("file", "config_json").foreachPartition(write_partition)


def plan_pool_sync(pages: DataFrame, source: Capture, target_workspace: str) -> DataFrame:
    """One create request per source pool on the target; no existence check."""
    cfg = pool_create_configs(pages, [source])
    return cfg.select(
        F.lit(target_workspace).alias("target_workspace"),
        F.col("config.instance_pool_name").alias("instance_pool_name"),
        config_json(F.col("config")).alias("request_body"),
    )


def run_plan_pool_sync(spark: SparkSession, data_dir: str, source: str | None = None,
                       target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return plan_pool_sync(pages, src, tgt.workspace)


def pool_sync_missing_only(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """The create plan restricted to pools whose name the target lacks (NULL matches NULL)."""
    plan = plan_pool_sync(pages, source, target.workspace)
    names = normalized(pages, "instance_pools", captures=[target]).select(F.col("name").alias("_n")).distinct()
    return plan.join(names, plan["instance_pool_name"].eqNullSafe(names["_n"]), "left_anti")


def run_pool_sync_missing_only(spark: SparkSession, data_dir: str, source: str | None = None,
                               target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return pool_sync_missing_only(pages, src, tgt)


def write_sync_plan(plan: DataFrame, out_path: str) -> None:
    """Write the plan table (Parquet) to the new folder ``out_path``. Sending the requests is left to the operator."""
    plan.write.parquet(out_path)
