"""What is left to hand over once accounts and resources exist on the target.

Ids change in a migration and names don't, so references are rewritten through
the names. All reports compare the latest source and target captures and count
only records that pass their kind's strict check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.json import get_sql, json_type_sql
from snapshot_audit.plans.captures import Capture, resolve_sides
from snapshot_audit.plans.identity import home_coverage
from snapshot_audit.plans.kinds import JOBS, KindSpec
from snapshot_audit.plans.listings import by_kind, good_records, listing_records
from snapshot_audit.plans.objects import USERS_ROOT
from snapshot_audit.sources import read_listing_pages

# Where a record of each kind keeps its id; secret scopes have none.
ID_KEYS = {
    "users": "id",
    "groups": "id",
    "instance_pools": "instance_pool_id",
    "clusters": "cluster_id",
    "jobs": "job_id",
    "objects": "object_id",
}


def id_sql(path: str) -> str:
    """SQL text of an id as text: a string or an integer, NULL for any other value."""
    value = get_sql("rec", path)
    return f"CASE WHEN {json_type_sql(value)} IN ('string', 'integer') THEN {get_sql('rec', path, 'string')} END"


def resource_id_map(pages: DataFrame, source: Capture, target: Capture, kinds: list[str] | None = None) -> DataFrame:
    """Each source id with the one target id of the same kind and name.

    ``candidates`` counts the target ids of that name; unless it is 1,
    ``target_id`` is NULL: an absent or ambiguous name is never guessed.
    """
    recs = good_records(listing_records(pages, kinds or list(ID_KEYS), [source, target]))
    ids = recs.select(
        "kind",
        by_kind(KindSpec.name_sql).alias("name"),
        by_kind(lambda spec: id_sql(ID_KEYS[spec.kind]) if spec.kind in ID_KEYS else "CAST(NULL AS STRING)").alias("id"),
        source.predicate().alias("is_source"),
    ).where("name IS NOT NULL AND id IS NOT NULL").distinct()
    found = ids.where("NOT is_source").groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("id").alias("target_id")
    )
    return ids.where("is_source").join(found, ["kind", "name"], "left").select(
        "kind",
        F.col("id").alias("source_id"),
        "name",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("target_id")).alias("target_id"),
    )


def run_resource_id_map(spark: SparkSession, data_dir: str, source: str | None = None,
                        target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return resource_id_map(pages, *resolve_sides(pages, source, target))


def plan_job_sync(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """One create request per source job, for an operator to replay; nothing is sent.

    The request is the job's settings. A reference to an existing cluster is
    replaced by the id of the target's cluster of that name ('mapped'), or by
    null where there is no such cluster or more than one ('unmapped').
    """
    jobs = good_records(listing_records(pages, ["jobs"], [source, target])).withColumn("job_name", F.expr(JOBS.name_sql()))
    on_target = jobs.where(target.predicate()).select(F.col("job_name").alias("_name"), F.lit(True).alias("_found")).distinct()
    clusters = (
        resource_id_map(pages, source, target, ["clusters"])
        .groupBy(F.col("source_id").alias("_cluster"))
        .agg(F.min("target_id").alias("_new"), F.max("target_id").alias("_other"))
        .where("_new = _other")
    )
    reference = "settings.existing_cluster_id"
    plan = jobs.where(source.predicate()).withColumn("_old", F.expr(id_sql(reference)))
    plan = plan.join(on_target, plan["job_name"].eqNullSafe(on_target["_name"]), "left")
    plan = plan.join(clusters, plan["_old"] == clusters["_cluster"], "left")
    body = """to_json(transform_values(
        variant_get(rec, '$.settings', 'map<string, variant>'),
        (k, v) -> CASE WHEN k <> 'existing_cluster_id' THEN v
                       WHEN _new IS NULL THEN parse_json('null')
                       ELSE CAST(_new AS VARIANT) END), map('ignoreNullFields', 'false'))"""
    return plan.select(
        F.lit(target.workspace).alias("target_workspace"),
        "job_name",
        F.coalesce("_found", F.lit(False)).alias("on_target"),
        F.when(F.expr(f"{json_type_sql(get_sql('rec', reference))} IN ('absent', 'null')"), "none")
        .when(F.col("_new").isNotNull(), "mapped").otherwise("unmapped").alias("cluster_reference"),
        F.expr(body).alias("request_body"),
    )


def run_plan_job_sync(spark: SparkSession, data_dir: str, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return plan_job_sync(pages, *resolve_sides(pages, source, target))


def user_handover(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Per source user: is the account missing on the target, and how many of the
    user's home files and of the jobs and clusters that the user created."""
    recs = good_records(listing_records(pages, ["users", "jobs", "clusters"], [source, target]))
    named = recs.select(
        "kind",
        by_kind(KindSpec.name_sql).alias("name"),
        F.expr(get_sql("rec", "creator_user_name", "string")).alias("creator"),
        source.predicate().alias("is_source"),
    ).where("name IS NOT NULL").distinct()
    there = named.where("NOT is_source").select("kind", "name").distinct()
    missing = named.where("is_source").join(there, ["kind", "name"], "left_anti")
    users = named.where("is_source AND kind = 'users'").select(F.col("name").alias("user_name")).distinct()
    accounts = missing.where("kind = 'users'").select(F.col("name").alias("user_name"), F.lit(True).alias("gone")).distinct()
    created = missing.where("kind <> 'users'").groupBy(F.col("creator").alias("user_name")).agg(
        F.count_if(F.col("kind") == "jobs").alias("jobs"), F.count_if(F.col("kind") == "clusters").alias("clusters")
    )
    homes = home_coverage(pages, source, target).select("home", "missing")
    return (
        users.withColumn("home", F.concat(F.lit(USERS_ROOT + "/"), "user_name"))
        .join(accounts, "user_name", "left").join(created, "user_name", "left").join(homes, "home", "left")
        .select(
            "user_name",
            F.coalesce("gone", F.lit(False)).alias("account_missing"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing_files"),
            F.coalesce("jobs", F.lit(0)).cast("bigint").alias("missing_jobs"),
            F.coalesce("clusters", F.lit(0)).cast("bigint").alias("missing_clusters"),
        )
    )


def run_user_handover(spark: SparkSession, data_dir: str, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return user_handover(pages, *resolve_sides(pages, source, target))
