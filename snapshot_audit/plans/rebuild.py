"""Plans that recreate groups and metastore tables on the target, and who still lacks an account there.

Every plan is a table for an operator to replay; nothing is sent or run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.json import get_sql, json_type_sql
from snapshot_audit.plans.captures import Capture, resolve_sides
from snapshot_audit.plans.catalog import TABLE, catalog_tables, detail_value
from snapshot_audit.plans.commits import scan_commit_history
from snapshot_audit.plans.handover import ID_KEYS, id_sql, resource_id_map
from snapshot_audit.plans.identity import direct_members
from snapshot_audit.plans.listings import by_kind, good_records, listing_records, normalized
from snapshot_audit.sources import read_listing_pages, read_metastore_tables, read_table_descriptions, read_txn_log_lines

MEMBER_KINDS = {"user": "users", "group": "groups"}


def plan_group_sync(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """One request per source group that the target lacks ('create') or whose members it lacks ('update').

    ``member_ids`` are the target's ids of the members to add. A member whose name
    the target lacks or bears more than once is named in ``unmatched``. Groups
    that share a name count as one, and no member is ever removed.
    """
    groups = normalized(pages, "groups", captures=[source, target]).where("displayName IS NOT NULL")
    named = lambda side: groups.where(side.predicate()).select(F.col("displayName").alias("group_name")).distinct()
    members = direct_members(pages, [source, target]).where("member_name IS NOT NULL")
    columns = ["group_name", "member_kind", "member_name"]
    held, wanted = (members.where(side.predicate()).select(*columns).distinct() for side in (target, source))
    ids = resource_id_map(pages, source, target, list(MEMBER_KINDS.values())).groupBy("kind", "name").agg(F.max("target_id").alias("target_id"))
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in MEMBER_KINDS.items() for x in pair]), F.col("member_kind"))
    to_add = wanted.join(held, columns, "left_anti").withColumns({"kind": kind, "name": F.col("member_name")}).join(ids, ["kind", "name"], "left")
    added = to_add.groupBy("group_name").agg(
        F.array_sort(F.collect_set("target_id")).alias("member_ids"),
        F.array_sort(F.collect_set(F.when(F.col("target_id").isNull(), F.concat_ws(":", "member_kind", "member_name")))).alias("unmatched"),
    )
    known = ids.where("kind = 'groups'").select(F.col("name").alias("group_name"), F.col("target_id").alias("target_group_id"))
    plan = named(source).join(named(target).withColumn("there", F.lit(True)), "group_name", "left").join(added, "group_name", "left")
    empty = F.array().cast("array<string>")
    return plan.where("there IS NULL OR member_ids IS NOT NULL").join(known, "group_name", "left").select(
        "group_name",
        F.when(F.col("there"), "update").otherwise("create").alias("action"),
        "target_group_id",
        F.coalesce("member_ids", empty).alias("member_ids"),
        F.coalesce("unmatched", empty).alias("unmatched"),
    )


def run_plan_group_sync(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    return plan_group_sync(pages, *resolve_sides(pages, source, target))


def quoted_name(name: Column) -> Column:
    """An SQL identifier in backticks."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def quoted_text(text: Column) -> Column:
    """An SQL string literal."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def plan_metastore_sync(metastore: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One create statement per table or view of the metastore, from its extended description.

    Columns are described up to the first row with an empty name, details such as
    the provider after it. Without provider and view text there is no statement.
    """
    row = F.struct("pos", "col_name", "data_type", "comment")
    described = descriptions.groupBy(*TABLE).agg(F.array_sort(F.collect_set(row)).alias("rows"))
    end = F.array_position(F.transform("rows", lambda r: r["col_name"]), "").cast("int")
    described = described.withColumn("size", F.when(end > 0, end - 1).otherwise(F.size("rows"))).withColumns({
        "columns": F.transform(F.slice("rows", 1, F.col("size")), lambda r: F.struct(r["col_name"].alias("name"), r["data_type"].alias("type"), r["comment"].alias("comment"))),
        "details": F.slice("rows", F.col("size") + 1, F.size("rows")),
    })
    detail = lambda key: F.get(F.filter("details", lambda r: r["col_name"] == key), F.lit(0))["data_type"]
    keys = {"table_type": "Type", "provider": "Provider", "location": "Location", "view_text": "View Text", "owner": "Owner"}
    described = described.select(*TABLE, "columns", *[detail(key).alias(name) for name, key in keys.items()])
    tables = catalog_tables(metastore)
    plan = tables.join(described, [tables["database"] == described["db_name"], tables["table"] == described["table_name"]], "left")

    name = F.concat(quoted_name(F.col("database")), F.lit("."), quoted_name(F.col("table")))
    column = lambda c: F.concat_ws(" ", quoted_name(c["name"]), c["type"], F.concat(F.lit("COMMENT "), quoted_text(c["comment"])))
    columns = F.when(F.size("columns") > 0, F.concat(F.lit("("), F.array_join(F.transform("columns", column), ", "), F.lit(")")))
    table = F.concat_ws(
        " ", F.lit("CREATE TABLE"), name, columns, F.concat(F.lit("USING "), quoted_name(F.col("provider"))), F.concat(F.lit("LOCATION "), quoted_text(F.col("location")))
    )
    view = F.concat_ws(" ", F.lit("CREATE VIEW"), name, F.lit("AS"), F.col("view_text"))
    statement = F.when(F.col("view_text").isNotNull(), view).when(F.col("provider").isNotNull(), table)
    none = F.array().cast("array<struct<name:string,type:string,comment:string>>")
    return plan.select("database", "table", *keys, F.coalesce("columns", none).alias("columns"), statement.alias("create_statement"))


def run_plan_metastore_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_metastore_sync(read_metastore_tables(spark, data_dir), read_table_descriptions(spark, data_dir))


def write_metastore_plan(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the plan to ``out_dir/tables`` and the tables that can't be recreated to ``out_dir/undescribed``; both are new."""
    plan = run_plan_metastore_sync(spark, data_dir)
    plan.where("create_statement IS NOT NULL").write.parquet(f"{out_dir}/tables")
    plan.where("create_statement IS NULL").select("database", "table", "table_type").write.parquet(f"{out_dir}/undescribed")


def principals_without_account(pages: DataFrame, history: DataFrame, descriptions: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Everyone who writes or owns lake tables or created source jobs or clusters, without an active account on the target.

    Names match exactly; service accounts count like people.
    """
    created = good_records(listing_records(pages, ["jobs", "clusters"], [source]))
    creator = get_sql("rec", "creator_user_name")
    created = created.where(F.expr(f"{json_type_sql(creator)} = 'string'")).select(
        "kind", F.expr(get_sql("rec", "creator_user_name", "string")).alias("principal"), by_kind(lambda spec: id_sql(ID_KEYS[spec.kind]) if spec.kind in ID_KEYS else "CAST(NULL AS STRING)").alias("id")
    ).distinct()
    parts = {
        "tables_written": history.groupBy(F.col("user_name").alias("principal")).agg(F.count_distinct(F.struct(*TABLE)).alias("tables_written"), F.max("commit_ts").alias("last_commit_ts")),
        "tables_owned": detail_value(descriptions, "Owner", "principal").groupBy("principal").agg(F.count("*").alias("tables_owned")),
        "created": created.groupBy("principal").agg(*[F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(kind) for kind in ("jobs", "clusters")]),
    }
    all_parts = parts["tables_written"].unionByName(parts["tables_owned"], allowMissingColumns=True).unionByName(parts["created"], allowMissingColumns=True)
    counts = ["tables_written", "tables_owned", "jobs", "clusters"]
    people = all_parts.where("principal IS NOT NULL").groupBy("principal").agg(
        F.max("last_commit_ts").alias("last_commit_ts"), *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    accounts = normalized(pages, "users", captures=[target]).groupBy(F.col("userName").alias("principal")).agg(F.max(F.coalesce("active", F.lit(False))).alias("active"))
    return people.join(accounts, "principal", "left").where("active IS NOT TRUE").select(
        "principal", F.when(F.col("active").isNull(), "absent").otherwise("inactive").alias("account"), "tables_written", "last_commit_ts", "tables_owned", "jobs", "clusters"
    )


def run_principals_without_account(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    history = scan_commit_history(read_txn_log_lines(spark, data_dir))
    return principals_without_account(pages, history, read_table_descriptions(spark, data_dir), *resolve_sides(pages, source, target))
