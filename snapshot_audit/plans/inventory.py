"""Inventories of pools and clusters per capture, and dangling id references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.json import json_type, vget
from snapshot_audit.plans.kinds import CLUSTERS, JOBS
from snapshot_audit.plans.listings import listing_records, normalized
from snapshot_audit.sources import read_listing_pages

CAP = ["workspace", "captured_at"]


def _string_at(path: str):
    v = vget(F.col("rec"), path)
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string"))


def pool_capacity_by_node_type(pages: DataFrame) -> DataFrame:
    pools = normalized(pages, "instance_pools")
    return pools.groupBy(*CAP, "node_type_id").agg(
        F.count(F.lit(1)).alias("pools"),
        F.sum("min_idle_instances").cast("bigint").alias("min_idle_total"),
        F.count_if(F.col("elastic_disk_enabled")).alias("elastic_pools"),
    )


def run_pool_capacity_by_node_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_capacity_by_node_type(read_listing_pages(spark, data_dir))


def cluster_runtime_inventory(pages: DataFrame) -> DataFrame:
    recs = listing_records(pages, ["clusters"]).where(CLUSTERS.check.failure("rec").isNull())
    rows = recs.select(
        *CAP,
        F.try_variant_get(F.col("rec"), "$['spark_version']", "string").alias("dbr_version"),
        _string_at("cluster_source").alias("cluster_source"),
        F.try_variant_get(F.col("rec"), "$['autotermination_minutes']", "bigint").alias("auto"),
    )
    return rows.groupBy(*CAP, "dbr_version", "cluster_source").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("auto") > 0).alias("auto_terminating"),
    )


def run_cluster_runtime_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_runtime_inventory(read_listing_pages(spark, data_dir))


def dangling_references(pages: DataFrame) -> DataFrame:
    """Jobs naming a cluster id, and clusters naming a pool id, absent from their capture.

    Two anti joins by (capture, id) against the ids of every clusters and
    instance pools record of the same capture.
    """
    recs = listing_records(pages, ["jobs", "clusters", "instance_pools"]).persist()
    cluster_ids = recs.where(F.col("kind") == "clusters").select(
        *CAP, _string_at("cluster_id").alias("id")
    ).where(F.col("id").isNotNull()).distinct()
    pool_ids = recs.where(F.col("kind") == "instance_pools").select(
        *CAP, _string_at("instance_pool_id").alias("id")
    ).where(F.col("id").isNotNull()).distinct()
    jobs = recs.where((F.col("kind") == "jobs") & JOBS.check.failure("rec").isNull()).select(
        *CAP,
        F.lit("job").alias("referrer_kind"),
        F.try_variant_get(F.col("rec"), "$['settings']['name']", "string").alias("referrer_name"),
        _string_at("settings.existing_cluster_id").alias("missing_id"),
    )
    clusters = recs.where((F.col("kind") == "clusters") & CLUSTERS.check.failure("rec").isNull()).select(
        *CAP,
        F.lit("cluster").alias("referrer_kind"),
        F.try_variant_get(F.col("rec"), "$['cluster_name']", "string").alias("referrer_name"),
        _string_at("instance_pool_id").alias("missing_id"),
    )

    def dangling(refs, ids):
        refs = refs.where(F.col("missing_id").isNotNull())
        cond = (
            (refs["workspace"] == ids["workspace"]) & (refs["captured_at"] == ids["captured_at"])
            & (refs["missing_id"] == ids["id"])
        )
        return refs.join(ids, cond, "left_anti")

    return dangling(jobs, cluster_ids).unionByName(dangling(clusters, pool_ids))


def run_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_references(read_listing_pages(spark, data_dir))
