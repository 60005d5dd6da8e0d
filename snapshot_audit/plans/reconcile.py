"""Migration checks: what the source holds that the target lacks.

Eight checks compare the latest source capture with the latest target
capture. Six are one-way bag differences over the normalized rows of a kind
(a distinct row seen m times on the source and n times on the target is
missing max(m - n, 0) times); the groups check is set membership by name
(one target copy covers every source copy). Target-only rows never count and
an empty source matches.

All checks of one run read the pages of both captures once: the effective
page aggregate is the same sub-plan in every branch, so Spark reuses its
shuffle. Missing-row counts are sums of per-row surpluses and never expand
rows; only the diff tables repeat rows, through ``expand_surplus``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_counts_by_side, bag_union, expand_surplus, surplus_of
from snapshot_audit.plans.captures import SOURCE_PREFIX, Capture, capture_at, list_captures, resolve_capture, resolve_sides
from snapshot_audit.plans.kinds import KINDS
from snapshot_audit.plans.listings import (
    by_kind,
    effective_pages,
    good_records,
    envelope_records,
    kind_rows,
    page_records,
    quarantine,
    record_failure,
    require_no_failed,
    select_pages,
)
from snapshot_audit.plans.objects import (
    FILE_COLUMNS,
    USERS_ROOT,
    home_files_from,
    home_listing_pages,
    homes_from,
    object_rows,
)
from snapshot_audit.sources import read_listing_pages
from snapshot_audit.sources.versions import complete_folders, next_version
from snapshot_audit.streaming.common import state_root

INIT_SCRIPTS_PATH = "/FileStore/scripts"
CAP = ["workspace", "captured_at"]


@dataclass(frozen=True)
class Check:
    name: str
    kind: str
    columns: tuple[str, ...]
    membership: bool = False  # groups: membership by name instead of a bag difference


CHECKS: tuple[Check, ...] = (
    Check("secret_scopes", "secret_scopes", tuple(KINDS["secret_scopes"].column_names)),
    Check("instance_pools", "instance_pools", tuple(KINDS["instance_pools"].column_names)),
    Check("clusters", "clusters", tuple(KINDS["clusters"].column_names)),
    Check("jobs", "jobs", tuple(KINDS["jobs"].column_names)),
    Check("groups", "groups", ("displayName",), membership=True),
    Check("users", "users", tuple(KINDS["users"].column_names)),
    Check("init_scripts", "objects", tuple(FILE_COLUMNS)),
    Check("user_notebooks", "objects", tuple(FILE_COLUMNS)),
)
CHECK_BY_NAME = {c.name: c for c in CHECKS}


def capture_pages(pages: DataFrame, captures: list[Capture]) -> DataFrame:
    """Effective pages of every kind for the given captures."""
    return effective_pages(select_pages(pages, kinds=list(KINDS), captures=captures))


def check_pages(eff: DataFrame, check: Check, init_path: str = INIT_SCRIPTS_PATH) -> DataFrame:
    """The effective-page rows a check reads (failed pages included)."""
    if check.name == "init_scripts":
        return eff.where((F.col("kind") == "objects") & (F.col("listed_path") == init_path))
    if check.name == "user_notebooks":
        return home_listing_pages(eff.where(F.col("kind") == "objects"), USERS_ROOT)
    return eff.where(F.col("kind") == check.kind)


def check_rows(read: DataFrame, check: Check) -> DataFrame:
    """(workspace, captured_at, columns...) compared by a check, from the pages read."""
    if check.name == "init_scripts":
        return object_rows(read).select(*CAP, *FILE_COLUMNS)
    if check.name == "user_notebooks":
        return home_files_from(read, USERS_ROOT).select(*CAP, *FILE_COLUMNS)
    return kind_rows(read, KINDS[check.kind], CAP).select(*CAP, *check.columns)


def _missing_rows(rows: DataFrame, check: Check, source: Capture, target: Capture) -> DataFrame:
    """Missing rows with a ``surplus`` count (bag checks) or one row per source row (groups)."""
    cols = list(check.columns)
    counts = bag_counts_by_side(rows, cols, source.predicate(), target.predicate())
    if check.membership:
        # One target copy covers every source copy; a missing name repeats
        # once per source copy.
        return counts.where(F.col("right_count") == 0).select(*cols, F.col("left_count").alias("surplus"))
    return surplus_of(counts, cols)


def check_diff(pages: DataFrame, check_name: str, source: Capture, target: Capture,
               init_path: str = INIT_SCRIPTS_PATH) -> DataFrame:
    """Rows of one check that the target lacks, repeated as often as they are missing.

    Fails at run time when a page the check reads has no successful fetch.
    """
    check = CHECK_BY_NAME[check_name]
    eff = effective_pages(select_pages(pages, [check.kind], [source, target]), typed=KINDS[check.kind])
    read = require_no_failed(check_pages(eff, check, init_path), f"check {check.name}")
    missing = _missing_rows(check_rows(read, check), check, source, target)
    if check.membership:
        return expand_surplus(missing).select(F.col(check.columns[0]).alias("missing_group"))
    return expand_surplus(missing)


def _diff_runner(check_name: str):
    def run(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None) -> DataFrame:
        pages = read_listing_pages(spark, data_dir)
        src, tgt = resolve_sides(pages, source, target)
        return check_diff(pages, check_name, src, tgt)

    run.__name__ = f"run_diff_{check_name}"
    run.__doc__ = f"Rows of the {check_name} check that the target lacks (latest captures)."
    return run


run_diff_secret_scopes = _diff_runner("secret_scopes")
run_diff_instance_pools = _diff_runner("instance_pools")
run_diff_clusters = _diff_runner("clusters")
run_diff_jobs = _diff_runner("jobs")
run_diff_users = _diff_runner("users")
run_diff_user_notebooks = _diff_runner("user_notebooks")
run_missing_groups = _diff_runner("groups")


def run_diff_init_scripts(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None,
                          path: str = INIT_SCRIPTS_PATH) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return check_diff(pages, "init_scripts", src, tgt, init_path=path)


# -- verdicts ------------------------------------------------------------------


def pages_by_check(pages: DataFrame, homes: DataFrame, init_path: str = INIT_SCRIPTS_PATH) -> DataFrame:
    """``pages`` once for every check that reads them, with ``check_name`` and ``in_home``.

    A page maps to checks by kind; an object page to init_scripts when it lists
    ``init_path`` and to user_notebooks when it lists /Users or one of ``homes``
    (workspace, captured_at, home; distinct).
    """
    objects = pages.where(F.col("kind") == "objects")
    # Only object pages can be home listings, so only they meet the homes
    # table; Spark broadcasts it when its measured size allows.
    object_pages = objects.join(
        homes,
        [objects["workspace"] == homes["workspace"], objects["captured_at"] == homes["captured_at"],
         objects["listed_path"] == homes["home"]],
        "left",
    ).select(objects["*"], homes["home"].isNotNull().alias("in_home"))
    other_pages = pages.where(F.col("kind") != "objects").withColumn("in_home", F.lit(False))
    flagged = object_pages.unionByName(other_pages)
    object_checks = F.filter(
        F.array(
            F.when(F.col("listed_path") == init_path, F.lit("init_scripts")),
            F.when((F.col("listed_path") == USERS_ROOT) | F.col("in_home"), F.lit("user_notebooks")),
        ),
        lambda x: x.isNotNull(),
    )
    names = F.when(F.col("kind") == "objects", object_checks).otherwise(F.array(F.col("kind")))
    return flagged.select("*", F.explode(names).alias("check_name"))


def check_contributions(eff: DataFrame, init_path: str = INIT_SCRIPTS_PATH) -> tuple[DataFrame, DataFrame]:
    """What every page and record contributes to the eight checks.

    Returns ``(page_checks, record_rows)``. ``page_checks`` has one row per
    (page, check reading it) with ``failed``. ``record_rows`` has one row per
    (record, check) of effective pages with ``bad`` (fails the strict check)
    and ``key``: the compared row as JSON text, NULL when the record is not a
    compared row (bad records, and directory or untyped entries for the
    notebook check).
    """
    page_checks = pages_by_check(eff, homes_from(eff.where(F.col("kind") == "objects"), USERS_ROOT).distinct(), init_path)

    # One explode for all checks; the kind-specific parts are CASE branches.
    recs = page_checks.where(~F.col("failed")).select(
        "workspace", "captured_at", "kind", "check_name", "in_home",
        F.explode(envelope_records(F.col("doc"), F.col("kind"))).alias("rec"),
    )
    file_type = "try_variant_get(rec, '$.object_type', 'string')"
    branches = []
    for check in CHECKS:
        row = KINDS[check.kind].row_json_sql("rec")
        if check.name == "user_notebooks":
            row = f"CASE WHEN in_home AND {file_type} IS NOT NULL AND {file_type} <> 'DIRECTORY' THEN {row} END"
        branches.append(f"WHEN check_name = '{check.name}' THEN {row}")
    key = F.expr("CASE " + " ".join(branches) + " END")
    record_rows = (
        recs.select("workspace", "captured_at", "check_name", "in_home", "rec",
                    record_failure().isNotNull().alias("bad"))
        .select("workspace", "captured_at", "check_name", "bad", F.when(~F.col("bad"), key).alias("key"))
    )
    return page_checks.select("workspace", "captured_at", "check_name", "failed"), record_rows


def _membership_checks() -> list[str]:
    return [c.name for c in CHECKS if c.membership]


def _check_names_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c.name,) for c in CHECKS], "check_name string")


def validate_migration(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """One verdict row per check: missing_rows, quarantined, verdict.

    One scan of both captures, one aggregate by page, one aggregate by
    (check, compared row) that yields both the per-row surplus and the
    quarantine count, then one small aggregate by check.
    """
    return verdicts_from_effective(capture_pages(pages, [source, target]), source, target)


def verdicts_from_effective(eff: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """The verdict table from effective pages (as ``effective_pages`` returns them)."""
    return verdicts_from_contributions(*check_contributions(eff.where(source.predicate() | target.predicate())), source, target)


def verdicts_from_contributions(page_checks: DataFrame, record_rows: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """The verdict table from what ``check_contributions`` returns for both captures."""
    spark = page_checks.sparkSession
    is_src, is_tgt = source.predicate(), target.predicate()
    per_row = record_rows.groupBy("check_name", "key").agg(
        F.count_if(F.col("key").isNotNull() & is_src).alias("m"),
        F.count_if(F.col("key").isNotNull() & is_tgt).alias("n"),
        F.count_if(F.col("bad")).alias("q"),
    )
    membership = F.col("check_name").isin(*_membership_checks())
    surplus = F.when(membership, F.when(F.col("n") == 0, F.col("m")).otherwise(F.lit(0))).otherwise(
        F.greatest(F.col("m") - F.col("n"), F.lit(0))
    )
    per_check = per_row.groupBy("check_name").agg(
        F.sum(surplus).alias("missing"), F.sum("q").alias("quarantined")
    )
    failed = page_checks.groupBy("check_name").agg(F.count_if(F.col("failed")).alias("failed_pages"))
    g = (
        _check_names_frame(spark)
        .join(per_check, "check_name", "left")
        .join(failed, "check_name", "left")
        .select(
            "check_name",
            F.coalesce(F.col("missing"), F.lit(0)).alias("missing"),
            F.coalesce(F.col("quarantined"), F.lit(0)).alias("quarantined"),
            F.coalesce(F.col("failed_pages"), F.lit(0)).alias("failed_pages"),
        )
    )
    error = F.col("failed_pages") > 0
    return g.select(
        "check_name",
        F.when(error, F.lit(None)).otherwise(F.col("missing")).cast("bigint").alias("missing_rows"),
        F.col("quarantined").cast("bigint").alias("quarantined"),
        F.when(error, F.lit("error")).when(F.col("missing") == 0, F.lit("match")).otherwise(F.lit("mismatch"))
        .alias("verdict"),
    )


def validation_summary(diffs: dict[str, DataFrame]) -> DataFrame:
    """(check_name, missing_rows, matched) for named diff tables, one row each.

    A check matches when its diff is empty. Each count is a global aggregate,
    which gives 0 for an empty diff.
    """
    rows = [
        diff.agg(F.count(F.lit(1)).cast("bigint").alias("missing_rows")).select(
            F.lit(name).alias("check_name"), "missing_rows"
        )
        for name, diff in diffs.items()
    ]
    return bag_union(rows).withColumn("matched", F.col("missing_rows") == 0)


def run_validate_migration(spark: SparkSession, data_dir: str, source: str | None = None,
                           target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return validate_migration(pages, src, tgt)


def approx_missing_counts(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Missing-row count of every check as a number, NULL for checks with a failed page.

    The counts are exact sums of per-row surpluses (one partially aggregated
    shuffle per check, no row expansion), which is already as cheap as a
    sampled estimate and has no error.
    """
    v = validate_migration(pages, source, target)
    return v.select("check_name", F.col("missing_rows").cast("double").alias("missing_rows_estimate"))


def run_approx_missing_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                              target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return approx_missing_counts(pages, src, tgt)


def write_validation(pages: DataFrame, source: Capture, target: Capture, out_dir: str) -> DataFrame:
    """Write the quarantine, one missing-rows table per check and the verdicts.

    Each run writes a folder of its own under ``out_dir`` with the Parquet tables
    ``quarantine``, ``missing/<check>`` and, last, ``verdicts``; earlier runs stay as they are. The
    table of a check that reads a failed page is empty: what is missing there is
    not known. A bad record is in the quarantine once for every check that reads
    its page. The effective pages of both captures are persisted once and shared
    by all writes. Returns the verdicts as read back from storage.
    """
    spark = pages.sparkSession
    run = next_version(out_dir, len(validation_runs(spark, out_dir)))
    eff = capture_pages(pages, [source, target]).persist()
    try:
        homes = homes_from(eff.where(F.col("kind") == "objects"), USERS_ROOT).distinct()
        read = pages_by_check(eff, homes)
        quarantine(page_records(read, ["check_name"]), keep=["check_name"]).write.parquet(f"{run}/quarantine")
        for check in CHECKS:
            read = check_pages(eff, check)
            known = read.where("failed").isEmpty()
            read = read.where(~F.col("failed"))
            missing = _missing_rows(check_rows(read, check), check, source, target)
            table = expand_surplus(missing)
            if check.membership:
                table = table.select(F.col(check.columns[0]).alias("missing_group"))
            table.where(F.lit(known)).write.parquet(f"{run}/missing/{check.name}")
        verdicts_from_effective(eff, source, target).write.parquet(f"{run}/verdicts")
    finally:
        eff.unpersist()
    return spark.read.parquet(f"{run}/verdicts")


def validation_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of the completed validation runs under ``out_dir``, oldest first."""
    return [folder.removesuffix("/verdicts") for folder in complete_folders(spark, f"{out_dir}/*/verdicts")]


def read_validation(spark: SparkSession, run: str) -> DataFrame:
    """(part, check_name, row_json) of every row that a validation run wrote."""

    def rows(table: DataFrame, part: str, check: Column, columns: list) -> DataFrame:
        row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        return table.select(F.lit(part).alias("part"), check.alias("check_name"), row.alias("row_json"))

    verdicts, bad = spark.read.parquet(f"{run}/verdicts"), spark.read.parquet(f"{run}/quarantine")
    record = F.parse_json("record").alias("record")
    parts = [
        rows(verdicts, "verdict", F.col("check_name"), ["missing_rows", "quarantined", "verdict"]),
        rows(bad, "quarantine", F.col("check_name"), ["page_id", "workspace", "field", "reason", record]),
    ]
    for check in CHECKS:
        missing = spark.read.parquet(f"{run}/missing/{check.name}")
        parts.append(rows(missing, "missing", F.lit(check.name), missing.columns))
    return bag_union(parts)


def run_write_validation(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Validate the latest captures, store the run and return what its tables hold."""
    pages = read_listing_pages(spark, data_dir)
    out_dir = state_root(spark, "validation", data_dir, out_dir)
    write_validation(pages, *resolve_sides(pages, source, target), out_dir)
    return read_validation(spark, validation_runs(spark, out_dir)[-1])


# -- progress over target captures ----------------------------------------------


def migration_progress(pages: DataFrame, source: Capture, targets: list[Capture]) -> DataFrame:
    """Each check's missing rows and failed target pages for every target capture.

    For a bag check, missing_c = sum_r max(m_r - n_cr, 0) = total - sum_r
    min(m_r, n_cr), and for the membership check missing_c = total - sum of
    m_r over the names present in capture c. Rows are counted once per
    (check, row JSON, capture); a window over these counts gives each target
    count its source count, so no capture is paired with every source row.
    Failed pages are skipped when counting rows.
    """
    spark = pages.sparkSession
    eff = capture_pages(pages, [source, *targets])
    page_checks, record_rows = check_contributions(eff)
    target_ws = F.col("workspace") == targets[0].workspace
    sides = [(True, source), *[(False, c) for c in targets]]
    side = F.explode(F.filter(
        F.array(F.when(source.predicate(), F.lit(True)), F.when(target_ws, F.lit(False))), lambda s: s.isNotNull()
    ))
    counts = (
        record_rows.where(F.col("key").isNotNull())
        .select("check_name", "key", "captured_at", side.alias("is_source"))
        .groupBy("check_name", "key", "captured_at", "is_source").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("m", F.sum(F.when(F.col("is_source"), F.col("n")).otherwise(0)).over(Window.partitionBy("check_name", "key")))
    )
    membership = F.col("check_name").isin(*_membership_checks())
    # For the source capture itself this is the total.
    matched = counts.groupBy("check_name", "captured_at", "is_source").agg(
        F.sum(F.when(membership, F.col("m")).otherwise(F.least(F.col("m"), F.col("n")))).alias("matched")
    )
    failed = (
        page_checks.where(target_ws)
        .groupBy("check_name", "captured_at")
        .agg(F.count_if(F.col("failed")).alias("failed_pages"))
    )
    grid = spark.createDataFrame(
        [(c.captured_at, is_source, check.name) for is_source, c in sides for check in CHECKS],
        "captured_at timestamp, is_source boolean, check_name string",
    )
    of_source = F.max(F.when(F.col("is_source"), F.col("matched"))).over(Window.partitionBy("check_name"))
    return (
        grid.join(matched, ["check_name", "captured_at", "is_source"], "left")
        .withColumn("total", of_source)
        .where(~F.col("is_source"))
        .join(failed, ["check_name", "captured_at"], "left")
        .select(
            "captured_at",
            "check_name",
            (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("matched"), F.lit(0)))
            .cast("bigint").alias("missing_rows"),
            F.coalesce(F.col("failed_pages"), F.lit(0)).cast("bigint").alias("failed_pages"),
        )
    )


def run_migration_progress(spark: SparkSession, data_dir: str, source: str | None = None,
                           target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return migration_progress(pages, src, list_captures(pages, tgt.workspace))


# -- any two captures ------------------------------------------------------------


def snapshot_diff(pages: DataFrame, a: Capture, b: Capture) -> DataFrame:
    """(kind, row_json, surplus) for rows capture ``a`` holds more often than ``b``.

    All seven kinds at once; failed pages are skipped.
    """
    recs = good_records(page_records(capture_pages(pages, [a, b])))
    rows = recs.select(*CAP, "kind", by_kind(lambda spec: spec.row_json_sql()).alias("row_json"))
    return surplus_of(bag_counts_by_side(rows, ["kind", "row_json"], a.predicate(), b.predicate()),
                      ["kind", "row_json"])


def run_snapshot_diff(spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None,
                      source_captured_at: datetime | None = None, target_captured_at: datetime | None = None) -> DataFrame:
    """What one capture holds beyond another; by default the source's and the target's latest.

    ``source`` and ``target`` may name the same workspace, to compare two of its captures.
    """
    pages = read_listing_pages(spark, data_dir)
    a, b = resolve_sides(pages, source, target)
    return snapshot_diff(pages, capture_at(a, source_captured_at), capture_at(b, target_captured_at))


def union_listings(pages: DataFrame, capture: Capture, paths: list[str]) -> DataFrame:
    """Bag union of the object listings of ``paths`` (a path given twice counts twice).

    The path list is a parameter, so the table of wanted paths is as small as
    the list; the listing rows join it by listed path, which repeats the rows
    of a path once per time it is named.
    """
    spark = pages.sparkSession
    wanted = spark.createDataFrame([(p,) for p in paths], "listed_path string")
    distinct_paths = sorted(set(paths))
    if not distinct_paths:
        return wanted.select("listed_path", *[F.lit(None).cast("string").alias(c) for c in FILE_COLUMNS])
    rows = object_rows(effective_pages(select_pages(pages, ["objects"], [capture], distinct_paths), typed=KINDS["objects"]))
    return rows.join(wanted, "listed_path").select("listed_path", *FILE_COLUMNS)


def run_union_listings(spark: SparkSession, data_dir: str, workspace: str | None = None,
                       paths: tuple[str, ...] = (USERS_ROOT, INIT_SCRIPTS_PATH),
                       captured_at: datetime | None = None) -> DataFrame:
    """Union of the listings of ``paths`` in a capture of a workspace (default: the source's latest)."""
    pages = read_listing_pages(spark, data_dir)
    capture = capture_at(resolve_capture(pages, workspace, SOURCE_PREFIX), captured_at)
    return union_listings(pages, capture, list(paths))
