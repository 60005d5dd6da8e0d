"""Workspace object tree: homes, their files and directory coverage.

Object listings are one directory per listing: ``listed_path`` is the folder
that was listed and each record an entry in it. A user's home is a
``DIRECTORY`` entry of the ``/Users`` listing. Everything here is a filter,
semi join or aggregate over the normalized object rows of a capture; nothing
walks the tree on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_counts_by_side, expand_surplus, surplus_of
from snapshot_audit.operators.closure import reachable
from snapshot_audit.plans.captures import Capture, resolve_sides
from snapshot_audit.plans.kinds import OBJECTS
from snapshot_audit.plans.listings import (
    effective_pages,
    kind_rows,
    normalized,
    require_no_failed,
    select_pages,
)
from snapshot_audit.sources import read_listing_pages

USERS_ROOT = "/Users"
CAP = ["workspace", "captured_at"]
FILE_COLUMNS = ["file_name", "file_path", "file_type"]


def object_rows(eff: DataFrame) -> DataFrame:
    """Normalized object rows (workspace, captured_at, listed_path, file_*) of effective pages."""
    return kind_rows(eff.where(F.col("kind") == "objects"), OBJECTS, [*CAP, "listed_path"])


def homes_from(users_listing: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """(workspace, captured_at, home) for the DIRECTORY entries of the root listing."""
    rows = object_rows(users_listing.where(F.col("listed_path") == root))
    return rows.where(F.col("file_type") == "DIRECTORY").select(*CAP, F.col("file_path").alias("home"))


def home_pages(eff_objects: DataFrame, homes: DataFrame) -> DataFrame:
    """Effective object pages whose listed path is a home of the same capture."""
    cond = [
        eff_objects["workspace"] == homes["workspace"],
        eff_objects["captured_at"] == homes["captured_at"],
        eff_objects["listed_path"] == homes["home"],
    ]
    return eff_objects.join(homes, cond, "left_semi")


def home_listing_pages(eff_objects: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Pages of the root listing and of every home listing found in it."""
    root_pages = eff_objects.where(F.col("listed_path") == root)
    homes = homes_from(root_pages, root)
    return root_pages.unionByName(home_pages(eff_objects, homes))


def home_files_from(pages_read: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Non-directory entries directly inside each home, from the pages read.

    ``pages_read`` holds effective object pages including the root listing.
    Repeated homes do not repeat entries (semi join); repeated entries stay.
    """
    homes = homes_from(pages_read, root)
    rows = object_rows(home_pages(pages_read, homes))
    return rows.where(F.col("file_type").isNotNull() & (F.col("file_type") != "DIRECTORY"))


def user_homes(pages: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Home directories directly under the root, for every capture; repeats kept."""
    rows = normalized(pages, "objects", listed_paths=[root])
    return rows.where(F.col("file_type") == "DIRECTORY").select(*CAP, "file_path")


def user_home_files(pages: DataFrame, root: str = USERS_ROOT, captures: list[Capture] | None = None,
                    fail_on_failed_pages: str | None = None) -> DataFrame:
    """Non-directory entries directly inside each home, per capture."""
    eff = effective_pages(select_pages(pages, ["objects"], captures), typed=OBJECTS)
    read = home_listing_pages(eff, root)
    if fail_on_failed_pages:
        read = require_no_failed(read, fail_on_failed_pages)
    return home_files_from(read, root).select(*CAP, *FILE_COLUMNS)


def run_user_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_homes(read_listing_pages(spark, data_dir))


def run_user_home_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_home_files(read_listing_pages(spark, data_dir))


# -- tree walk ---------------------------------------------------------------


def reachable_listing_rows(rows: DataFrame, root: str = USERS_ROOT) -> DataFrame:
    """Object rows of the listings reachable from the homes, at any depth.

    A listing is reachable when it is a home or the path of a DIRECTORY entry
    of a reachable listing. The walk is a breadth-first graph closure: one
    join per level, so the number of rounds is the tree depth. The closure
    stores the directory entries once; no level reads the listings again.
    """
    edges = rows.where(F.col("file_type") == "DIRECTORY").select(
        *CAP, F.col("listed_path").alias("src"), F.col("file_path").alias("dst")
    )
    homes = edges.where(F.col("src") == root).select(*CAP, F.col("dst").alias("node"))
    nodes = reachable(homes, edges, CAP).select(
        F.col("workspace").alias("_ws"), F.col("captured_at").alias("_cap"), F.col("node").alias("_node")
    )
    cond = (
        (F.col("workspace") == F.col("_ws"))
        & (F.col("captured_at") == F.col("_cap"))
        & (F.col("listed_path") == F.col("_node"))
    )
    return rows.join(nodes, cond, "left_semi")


def tree_files(pages: DataFrame, captures: list[Capture], root: str = USERS_ROOT) -> DataFrame:
    eff = effective_pages(select_pages(pages, ["objects"], captures), typed=OBJECTS)
    rows = object_rows(eff)
    reach = reachable_listing_rows(rows, root)
    return reach.where(F.col("file_type").isNotNull() & (F.col("file_type") != "DIRECTORY"))


def notebook_tree_diff(pages: DataFrame, source: Capture, target: Capture, root: str = USERS_ROOT) -> DataFrame:
    """Files at any depth under the homes that the target lacks (bag difference)."""
    files = tree_files(pages, [source, target], root)
    counts = bag_counts_by_side(files, FILE_COLUMNS, source.predicate(), target.predicate())
    return expand_surplus(surplus_of(counts, FILE_COLUMNS))


def run_notebook_tree_diff(spark: SparkSession, data_dir: str, source: str | None = None,
                           target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return notebook_tree_diff(pages, src, tgt)


# -- coverage and inventories ------------------------------------------------


def unlisted_directories(pages: DataFrame) -> DataFrame:
    """DIRECTORY entries whose path the same capture never listed at all."""
    rows = normalized(pages, "objects")
    dirs = rows.where(F.col("file_type") == "DIRECTORY").select(*CAP, "file_path").distinct()
    listed = select_pages(pages, ["objects"]).select(*CAP, F.col("listed_path")).distinct()
    cond = [
        dirs["workspace"] == listed["workspace"],
        dirs["captured_at"] == listed["captured_at"],
        dirs["file_path"] == listed["listed_path"],
    ]
    out = dirs.join(listed, cond, "left_anti")
    return out.select(*CAP, "file_path", path_depth(F.col("file_path")).alias("depth"))


def _segments(path):
    # '/a/b/c' -> ['a', 'b', 'c']: the empty text before a leading '/' is no segment.
    return F.filter(F.split(path, "/"), lambda s: s != "")


def path_depth(path):
    return F.size(_segments(path)).cast("int")


def run_unlisted_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_directories(read_listing_pages(spark, data_dir))


def object_counts_by_root(pages: DataFrame) -> DataFrame:
    """Objects and distinct paths per capture, top-two-level folder and type.

    A path without any segment ('/' or empty) has the root '/'.
    """
    rows = normalized(pages, "objects")
    segs = _segments(F.col("file_path"))
    root = F.when(segs.isNotNull(), F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, 2), "/")))
    keyed = rows.select(*CAP, root.alias("root"), "file_type", "file_path")
    # Distinct paths per group via a pre-aggregated (group, path) table:
    # partial aggregation absorbs repeats before the shuffle.
    per_path = keyed.groupBy(*CAP, "root", "file_type", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_path.groupBy(*CAP, "root", "file_type").agg(
        F.sum("n").cast("bigint").alias("objects"),
        F.count("file_path").cast("bigint").alias("distinct_paths"),
    )


def run_object_counts_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_counts_by_root(read_listing_pages(spark, data_dir))


def approx_distinct_paths(pages: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct object paths per capture.

    ``rsd`` 0.005 puts the 2 % error bound at four standard errors; the
    sketches merge map-side, so no path list is ever shuffled.
    """
    rows = normalized(pages, "objects")
    return rows.groupBy(*CAP).agg(
        F.approx_count_distinct("file_path", rsd).cast("double").alias("distinct_paths_estimate")
    )


def run_approx_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_paths(read_listing_pages(spark, data_dir))
