"""Users, groups and their homes across captures.

Group members name users and groups by id (``$ref`` = ``Users/<id>`` or
``Groups/<id>``); ids differ between workspaces, so members are resolved to
names within their own capture before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.json import vget, vstr
from snapshot_audit.operators.bag import bag_counts_by_side, surplus_of
from snapshot_audit.operators.closure import pair_closure
from snapshot_audit.plans.captures import Capture, resolve_sides
from snapshot_audit.plans.kinds import GROUPS, OBJECTS
from snapshot_audit.plans.listings import effective_pages, listing_records, normalized, select_pages
from snapshot_audit.plans.objects import USERS_ROOT, home_files_from, home_listing_pages, homes_from, user_homes
from snapshot_audit.session import settled
from snapshot_audit.sources import read_listing_pages

CAP = ["workspace", "captured_at"]


def _id(rec: Column) -> Column:
    # Ids are usually JSON strings; numbers are accepted and written in decimal.
    return F.try_variant_get(vget(rec, "id"), "$", "string")


def direct_members(pages: DataFrame, captures: list[Capture] | None = None) -> DataFrame:
    """(workspace, captured_at, group_name, member_kind, member_name), resolved by id.

    Groups failing the groups check are left out; unresolved members too.
    """
    recs = listing_records(pages, ["users", "groups"], captures)
    groups = recs.where((F.col("kind") == "groups") & GROUPS.check.failure("rec").isNull()).select(
        *CAP, _id(F.col("rec")).alias("gid"), vstr(F.col("rec"), "displayName").alias("group_name"), "rec"
    )
    users = recs.where(F.col("kind") == "users").select(
        *CAP, _id(F.col("rec")).alias("uid"), vstr(F.col("rec"), "userName").alias("user_name")
    ).where(F.col("uid").isNotNull() & F.col("user_name").isNotNull()).distinct()
    group_names = groups.select(*CAP, "gid", F.col("group_name").alias("member_group")).where(
        F.col("gid").isNotNull() & F.col("member_group").isNotNull()
    ).distinct()
    members = groups.select(
        *CAP,
        "group_name",
        F.explode(F.try_variant_get(F.col("rec"), "$['members']", "array<variant>")).alias("m"),
    ).select(*CAP, "group_name", F.try_variant_get(F.col("m"), "$['$ref']", "string").alias("ref"))
    ref_kind = F.regexp_extract("ref", r"^(Users|Groups)/(.+)$", 1)
    ref_id = F.regexp_extract("ref", r"^(Users|Groups)/(.+)$", 2)
    members = members.select(*CAP, "group_name", ref_kind.alias("rk"), ref_id.alias("rid"))
    as_user = members.where(F.col("rk") == "Users").join(
        users,
        (members["workspace"] == users["workspace"]) & (members["captured_at"] == users["captured_at"])
        & (members["rid"] == users["uid"]),
    ).select(members["workspace"], members["captured_at"], "group_name", F.lit("user").alias("member_kind"),
             F.col("user_name").alias("member_name"))
    as_group = members.where(F.col("rk") == "Groups").join(
        group_names,
        (members["workspace"] == group_names["workspace"]) & (members["captured_at"] == group_names["captured_at"])
        & (members["rid"] == group_names["gid"]),
    ).select(members["workspace"], members["captured_at"], "group_name", F.lit("group").alias("member_kind"),
             F.col("member_group").alias("member_name"))
    return as_user.unionByName(as_group)


def effective_group_members(pages: DataFrame) -> DataFrame:
    """Users in each group directly or through nested groups, with the shortest depth."""
    members = settled(direct_members(pages).where(F.col("group_name").isNotNull()).distinct())
    edges = members.where(F.col("member_kind") == "group").select(
        *CAP, F.col("group_name").alias("src"), F.col("member_name").alias("dst")
    ).distinct()
    roots = members.select(*CAP, F.col("group_name").alias("root"), F.col("group_name").alias("node")).distinct()
    reach = pair_closure(roots, edges, CAP)
    direct_users = members.where(F.col("member_kind") == "user").select(
        *CAP, F.col("group_name").alias("node"), F.col("member_name").alias("user_name")
    ).distinct()
    j = reach.join(direct_users, [*CAP, "node"])
    return j.groupBy(*CAP, F.col("root").alias("group_name"), "user_name").agg(
        (F.min("depth") + 1).cast("int").alias("depth")
    )


def run_effective_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_group_members(read_listing_pages(spark, data_dir))


def group_membership_diff(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Resolved members of source groups that the same-named target group lacks."""
    members = direct_members(pages, [source, target])
    cols = ["group_name", "member_kind", "member_name"]
    src = members.where(source.predicate()).select(*cols).distinct()
    tgt = members.where(target.predicate()).select(*cols).distinct()
    tgt_groups = normalized(pages, "groups", captures=[target]).select(
        F.col("displayName").alias("group_name")
    ).distinct()
    return src.join(tgt_groups, "group_name", "left_semi").join(tgt, cols, "left_anti")


def run_group_membership_diff(spark: SparkSession, data_dir: str, source: str | None = None,
                              target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return group_membership_diff(pages, src, tgt)


def fold_case(name: Column) -> Column:
    """Trim Unicode white space at both ends and fold case.

    Capitals are compared: they expand ligatures and sharp s and join letters
    that differ only in lower case (both sigmas, the micro sign and mu). The
    dotless i folds to no other letter, so it keeps a character of its own.
    """
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.upper(F.translate(trimmed, "ı", "\ue000"))


def user_name_case_conflicts(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """User names equal only after trimming and case folding, across source and target."""
    users = normalized(pages, "users", captures=[source, target]).where(F.col("userName").isNotNull())
    src = users.where(source.predicate()).select(F.col("userName").alias("source_user_name")).distinct()
    tgt = users.where(target.predicate()).select(F.col("userName").alias("target_user_name")).distinct()
    s = src.withColumn("_k", fold_case(F.col("source_user_name")))
    t = tgt.withColumn("_k", fold_case(F.col("target_user_name")))
    j = s.join(t, "_k")
    return j.where(F.col("source_user_name") != F.col("target_user_name")).select(
        "source_user_name", "target_user_name"
    )


def run_user_name_case_conflicts(spark: SparkSession, data_dir: str, source: str | None = None,
                                 target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return user_name_case_conflicts(pages, src, tgt)


# -- homes and users ------------------------------------------------------------


def _home_rows(pages: DataFrame, captures: list[Capture] | None = None):
    eff = effective_pages(select_pages(pages, ["objects"], captures), typed=OBJECTS)
    read = home_listing_pages(eff, USERS_ROOT)
    return read


def orphan_homes(pages: DataFrame) -> DataFrame:
    """Homes whose last path segment is no userName of the same capture."""
    homes = user_homes(pages).distinct()
    users = normalized(pages, "users").select(*CAP, "userName").where(F.col("userName").isNotNull()).distinct()
    h = homes.withColumn("home_user", F.substring_index(F.col("file_path"), "/", -1))
    cond = (
        (h["workspace"] == users["workspace"]) & (h["captured_at"] == users["captured_at"])
        & (h["home_user"] == users["userName"])
    )
    return h.join(users, cond, "left_anti").select(*CAP, "file_path", "home_user")


def run_orphan_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_homes(read_listing_pages(spark, data_dir))


def inactive_user_homes(pages: DataFrame) -> DataFrame:
    """Direct home files of users whose every listed record is inactive."""
    users = normalized(pages, "users").where(F.col("userName").isNotNull())
    inactive = users.groupBy(*CAP, F.col("userName").alias("user_name")).agg(
        F.bool_and(F.coalesce(F.col("active") == F.lit(False), F.lit(False))).alias("all_inactive")
    ).where(F.col("all_inactive"))
    homes = user_homes(pages).select(*CAP, F.col("file_path").alias("home")).distinct()
    files = home_files_from(_home_rows(pages), USERS_ROOT).groupBy(*CAP, F.col("listed_path").alias("home")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("file_type") == "NOTEBOOK").alias("notebooks")
    )
    u = inactive.withColumn("home", F.concat(F.lit(USERS_ROOT + "/"), F.col("user_name")))
    j = u.join(homes, [*CAP, "home"]).join(files, [*CAP, "home"], "left")
    return j.select(
        *CAP,
        "user_name",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("notebooks"), F.lit(0)).cast("bigint").alias("notebooks"),
    )


def run_inactive_user_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_user_homes(read_listing_pages(spark, data_dir))


def home_coverage(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Per source home: direct files on each side, files missing on the target and
    whether the target listed the home at all."""
    read = _home_rows(pages, [source, target])
    files = home_files_from(read, USERS_ROOT)
    src_homes = homes_from(read.where(source.predicate()), USERS_ROOT).select("home").distinct()
    counts = files.groupBy(F.col("listed_path").alias("home")).agg(
        F.count_if(source.predicate()).alias("source_files"),
        F.count_if(target.predicate()).alias("target_files"),
    )
    cols = ["file_name", "file_path", "file_type"]
    surplus = surplus_of(bag_counts_by_side(files, cols, source.predicate(), target.predicate()), cols)
    parent = F.expr("substring(file_path, 1, length(file_path) - length(file_name) - 1)")
    missing = surplus.groupBy(parent.alias("home")).agg(F.sum("surplus").alias("missing"))
    listed = select_pages(pages, ["objects"], [target]).select(F.col("listed_path").alias("home")).distinct()
    j = (
        src_homes.join(counts, "home", "left")
        .join(missing, "home", "left")
        .join(listed.withColumn("target_listed", F.lit(True)), "home", "left")
    )
    return j.select(
        "home",
        F.coalesce(F.col("source_files"), F.lit(0)).cast("bigint").alias("source_files"),
        F.coalesce(F.col("target_files"), F.lit(0)).cast("bigint").alias("target_files"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.col("target_listed"), F.lit(False)).alias("target_listed"),
    )


def run_home_coverage(spark: SparkSession, data_dir: str, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return home_coverage(pages, src, tgt)
