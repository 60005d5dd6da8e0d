"""Resource drift by name: classification, field-level differences, history,
renames and near-duplicate jobs.

A named resource is a row of a normalize_* table keyed by the kind's name
column (name, cluster_name, job_name, displayName, userName, file_path). The
compared row is the normalized row without workspace, capture time and
listed path, written as JSON with explicit nulls, so one code path serves all
seven kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_counts_by_side, bag_union
from snapshot_audit.plans.captures import Capture, list_captures, resolve_sides
from snapshot_audit.plans.kinds import KINDS, KindSpec
from snapshot_audit.plans.listings import by_kind, effective_pages, good_records, normalized, page_records, select_pages
from snapshot_audit.sources import read_listing_pages
from snapshot_audit.sources.versions import complete_folders, next_version
from snapshot_audit.streaming.common import state_root

CAP = ["workspace", "captured_at"]


def named_rows(pages: DataFrame, captures: list[Capture] | None = None, with_listed_path: bool = False) -> DataFrame:
    """(workspace, captured_at, kind, name, row_json, fields) for all seven kinds.

    ``fields`` is array<struct<field, value>> of the columns as text.
    ``row_json`` leaves out listed_path of object rows unless
    ``with_listed_path``. Failed pages are skipped.
    """
    recs = good_records(page_records(effective_pages(select_pages(pages, list(KINDS), captures))))

    def row(spec: KindSpec) -> str:
        return spec.row_json_sql(extra=("listed_path",) if with_listed_path and spec.kind == "objects" else ())

    return recs.select(
        *CAP,
        "kind",
        by_kind(KindSpec.name_sql).alias("name"),
        by_kind(row).alias("row_json"),
        by_kind(KindSpec.fields_sql).alias("fields"),
    )


def drift_by_name(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """missing / extra / changed / same for every (kind, name) on either side."""
    rows = named_rows(pages, [source, target])
    cols = ["kind", "name", "row_json"]
    counts = bag_counts_by_side(rows, cols, source.predicate(), target.predicate())
    g = counts.groupBy("kind", "name").agg(
        F.sum("left_count").cast("bigint").alias("source_rows"),
        F.sum("right_count").cast("bigint").alias("target_rows"),
        F.bool_and(F.col("left_count") == F.col("right_count")).alias("_same"),
    )
    status = (
        F.when(F.col("target_rows") == 0, F.lit("missing"))
        .when(F.col("source_rows") == 0, F.lit("extra"))
        .when(F.col("_same"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return g.select("kind", "name", status.alias("status"), "source_rows", "target_rows")


def run_drift_by_name(spark: SparkSession, data_dir: str, source: str | None = None,
                      target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return drift_by_name(pages, src, tgt)


def field_drift(pages: DataFrame, source: Capture, target: Capture) -> DataFrame:
    """Differing fields of resources present exactly once on each side under one name."""
    rows = named_rows(pages, [source, target]).where(F.col("name").isNotNull())
    is_src, is_tgt = source.predicate(), target.predicate()
    g = rows.groupBy("kind", "name").agg(
        F.count_if(is_src).alias("ns"),
        F.count_if(is_tgt).alias("nt"),
        F.max(F.when(is_src, F.col("fields"))).alias("sf"),
        F.max(F.when(is_tgt, F.col("fields"))).alias("tf"),
    ).where((F.col("ns") == 1) & (F.col("nt") == 1))
    pairs = g.select("kind", "name", F.posexplode("sf").alias("i", "s"), "tf").select(
        "kind", "name", F.col("s.field").alias("field"), F.col("s.value").alias("source_value"),
        F.col("tf")[F.col("i")]["value"].alias("target_value"),
    )
    return pairs.where(~F.col("source_value").eqNullSafe(F.col("target_value")))


def run_field_drift(spark: SparkSession, data_dir: str, source: str | None = None,
                    target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return field_drift(pages, src, tgt)


# -- slowly changing history ------------------------------------------------------

HISTORY_SCHEMA = "workspace string, kind string, name string, valid_from timestamp, valid_to timestamp, " \
                 "version_json string"


def capture_versions(pages: DataFrame, captures: list[Capture] | None = None) -> DataFrame:
    """(workspace, captured_at, kind, name, version_json) per named resource and capture.

    A version is the bag of the resource's normalized rows (object rows with
    their listed path), as a JSON array of row objects sorted by their text.
    """
    rows = named_rows(pages, captures, with_listed_path=True).where(F.col("name").isNotNull())
    return rows.groupBy(*CAP, "kind", "name").agg(
        F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list("row_json")), ","), F.lit("]"))
        .alias("version_json")
    )


def resource_history(versions: DataFrame, captures: DataFrame) -> DataFrame:
    """Runs of consecutive captures holding the same version (gaps and islands).

    ``captures``: (workspace, captured_at) of every capture. A run ends at the
    first later capture of the workspace that lacks the name or holds another
    version; valid_to is that capture's time, NULL for a run that reaches the
    latest capture.
    """
    wc = Window.partitionBy("workspace").orderBy("captured_at")
    caps = captures.select(*CAP).distinct().withColumn("idx", F.row_number().over(wc))
    next_cap = caps.select("workspace", (F.col("idx") - 1).alias("idx"), F.col("captured_at").alias("next_at"))
    v = versions.join(caps, CAP)
    wn = Window.partitionBy("workspace", "kind", "name").orderBy("idx")
    prev_idx = F.lag("idx").over(wn)
    prev_ver = F.lag("version_json").over(wn)
    starts = (prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | (prev_ver != F.col("version_json"))).cast("int")
    v = v.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(wn.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = v.groupBy("workspace", "kind", "name", "_run").agg(
        F.min("captured_at").alias("valid_from"),
        F.max("idx").alias("_last"),
        F.first("version_json").alias("version_json"),
    )
    out = runs.join(next_cap, [runs["workspace"] == next_cap["workspace"], runs["_last"] == next_cap["idx"]], "left")
    return out.select(
        runs["workspace"], "kind", "name", "valid_from", F.col("next_at").alias("valid_to"), "version_json"
    )


def resource_history_merge(pages: DataFrame) -> DataFrame:
    """Slowly changing history of every named resource over all captures."""
    caps = pages.select(*CAP).distinct()
    return resource_history(capture_versions(pages), caps)


def run_resource_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return resource_history_merge(read_listing_pages(spark, data_dir))


def merge_capture(history: DataFrame, versions: DataFrame, capture: Capture) -> DataFrame:
    """Upsert one capture's versions into a history table (same columns as above).

    Captures must be merged in time order; a capture not later than the
    latest time already in the workspace's history changes nothing, so
    re-merging is harmless. Open runs with an unchanged version stay open,
    other open runs close at the capture, and new or changed versions open
    new runs.
    """
    ws = F.col("workspace") == capture.workspace
    latest = F.greatest(F.unix_micros("valid_from"), F.coalesce(F.unix_micros("valid_to"), F.lit(0)))
    seen = history.where(ws).agg(F.max(latest).alias("us")).collect()[0]["us"]
    if seen is not None and seen >= capture.captured_at_us:
        return history
    cap_ts = capture.ts()
    new = versions.where(capture.predicate()).select("workspace", "kind", "name", "version_json")
    keys = ["workspace", "kind", "name"]
    open_runs = history.where(ws & F.col("valid_to").isNull())
    others = history.where(~(ws & F.col("valid_to").isNull()))
    kept = open_runs.join(new, [*keys, "version_json"], "left_semi")
    closed = open_runs.join(new, [*keys, "version_json"], "left_anti").withColumn("valid_to", cap_ts)
    opened = new.join(open_runs, [*keys, "version_json"], "left_anti").select(
        *keys, cap_ts.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "version_json"
    )
    cols = ["workspace", "kind", "name", "valid_from", "valid_to", "version_json"]
    return bag_union([others.select(*cols), kept.select(*cols), closed.select(*cols), opened.select(*cols)])


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history as the last complete merge left it; empty before the first."""
    versions = complete_folders(spark, f"{folder}/*")
    if not versions:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(versions[-1])


def merge_into_stored(spark: SparkSession, pages: DataFrame, capture: Capture, folder: str) -> None:
    """Merge one capture into the history stored under ``folder``.

    Each merge writes a new version of the table beside the old ones, so that a
    merge that is cut off leaves the last complete version in place. A capture
    that is already merged writes nothing.
    """
    before = stored_history(spark, folder)
    merged = merge_capture(before, capture_versions(pages, [capture]), capture)
    if merged is not before:
        merged.write.parquet(next_version(folder, len(complete_folders(spark, f"{folder}/*"))))


def merge_all_captures(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Merge every capture, in time order, into the history stored under ``folder``."""
    for capture in sorted(list_captures(pages), key=lambda c: c.captured_at_us):
        merge_into_stored(spark, pages, capture, folder)
    return stored_history(spark, folder)


def history_changes(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Per capture and kind: versions that it opened and closed, and those valid at it."""
    grid = captures.select(*CAP).distinct().select(*CAP, F.explode(F.array(*map(F.lit, KINDS))).alias("kind"))
    events = history.select("workspace", "kind", F.inline(F.array(
        F.struct(F.col("valid_from").alias("captured_at"), F.lit(1).alias("open"), F.lit(0).alias("close")),
        F.struct(F.col("valid_to").alias("captured_at"), F.lit(0).alias("open"), F.lit(1).alias("close")),
    )))
    counts = events.groupBy(*CAP, "kind").agg(F.sum("open").alias("opened"), F.sum("close").alias("closed"))
    upto = Window.partitionBy("workspace", "kind").orderBy("captured_at")
    return grid.join(counts, [*CAP, "kind"], "left").fillna(0, ["opened", "closed"]).withColumn(
        "current", F.sum(F.col("opened") - F.col("closed")).over(upto)
    )


def update_stored_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the captures one by one into the stored history and report what each changed.

    A later run goes on from the stored table; captures merged before change nothing.
    """
    pages = read_listing_pages(spark, data_dir)
    folder = state_root(spark, "resource_history", data_dir, state_dir)
    return history_changes(merge_all_captures(spark, pages, folder), pages)


# -- renames and copies --------------------------------------------------------------


def renamed_resource_matching(
    pages: DataFrame, source: Capture, target: Capture, least_similarity: float = 0.5
) -> DataFrame:
    """Pair source-only names with target-only names holding the same other fields.

    A resource missing on the target and a target-only resource of the same
    kind are probably one renamed resource when everything but the name is
    equal. Candidates are blocked by (kind, the other fields), and for settings
    that many resources share also by these and the name's family, and by these
    and the name with its numbers. The first two pair a block's only missing with
    its only extra resource; the last compares all names of a block, which differ
    in separators and copy markers only. Of these pairs, those are reported whose
    names are each other's most similar; ties are left out. name_similarity is 1 - Levenshtein
    distance / longer name length; pairs below ``least_similarity`` are left out,
    since kinds with few fields agree in them by chance, unless the names differ
    in separators and copy markers only.
    """
    drift = drift_by_name(pages, source, target).where(F.col("status").isin("missing", "extra"))
    rows = named_rows(pages, [source, target]).where(F.col("name").isNotNull())
    others = F.to_json(F.filter(F.col("fields"), lambda f: f["field"] != F.col("_name_col")))
    name_cols = F.create_map(*[x for s in KINDS.values() for x in (F.lit(s.kind), F.lit(s.name_column))])
    rows = rows.withColumn("_name_col", F.element_at(name_cols, F.col("kind"))).withColumn("sig", others)
    cand = rows.join(drift, ["kind", "name"]).select("kind", "name", "status", "sig").distinct()
    parts = F.array(F.lit(None), name_family(F.col("name")), numbered_name(F.col("name")))
    missing, extra, numbered = F.col("status") == "missing", F.col("status") == "extra", F.col("level") == 2
    blocks = cand.select("*", F.posexplode(parts).alias("level", "part")).groupBy("kind", "sig", "level", "part").agg(
        F.count_if(missing).alias("nm"),
        F.count_if(extra).alias("ne"),
        F.max(F.when(missing, F.col("name"))).alias("one_missing"),
        F.max(F.when(extra, F.col("name"))).alias("one_extra"),
        F.collect_list(F.when(missing & numbered, F.col("name"))).alias("all_missing"),
        F.collect_list(F.when(extra & numbered, F.col("name"))).alias("all_extra"),
    ).where((F.col("nm") > 0) & (F.col("ne") > 0) & (numbered | ((F.col("nm") == 1) & (F.col("ne") == 1))))
    sources = F.when(numbered, F.col("all_missing")).otherwise(F.array("one_missing"))
    targets = F.when(numbered, F.col("all_extra")).otherwise(F.array("one_extra"))
    pairs = blocks.select("kind", "sig", F.explode(sources).alias("source_name"), targets.alias("targets")).select(
        "kind", "sig", "source_name", F.explode("targets").alias("target_name")
    ).distinct()
    dist = F.levenshtein("source_name", "target_name")
    longest = F.greatest(F.length("source_name"), F.length("target_name"))
    ranked = pairs.select(
        "kind", "source_name", "target_name",
        (1 - dist / F.greatest(longest, F.lit(1))).cast("double").alias("name_similarity"),
        F.col("sig").alias("shared_fields"),
    ).where((F.col("name_similarity") >= least_similarity) | (numbered_name(F.col("source_name")) == numbered_name(F.col("target_name"))))

    def best_for(name: str) -> Column:
        w = Window.partitionBy("kind", "shared_fields", name).orderBy(F.desc("name_similarity"))
        return (F.row_number().over(w) == 1) & (F.coalesce(F.lead("name_similarity").over(w), F.lit(-1.0)) < F.col("name_similarity"))

    mutual = ranked.withColumn("_source", best_for("source_name")).withColumn("_target", best_for("target_name"))
    return mutual.where("_source AND _target").drop("_source", "_target")


def run_renamed_resource_matching(spark: SparkSession, data_dir: str, source: str | None = None,
                                  target: str | None = None) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages, source, target)
    return renamed_resource_matching(pages, src, tgt)


def name_family(name: Column) -> Column:
    """Family key of a job name: case folded, copy markers, digits and separators removed.

    A name of nothing else is a family of its own.
    """
    whole = F.lower(F.trim(name))
    n = F.regexp_replace(whole, r"[0-9\s_\-\.\(\)\[\]#]+", " ")
    n = F.trim(F.regexp_replace(n, r"\b(copy|clone|backup|old|new|test|tmp|v)\b", " "))
    n = F.regexp_replace(n, " +", " ")
    return F.when(n == "", whole).otherwise(n)


def numbered_name(name: Column) -> Column:
    """Like the family key, but with the name's numbers; versions such as v2 count as copy markers."""
    whole = F.lower(F.trim(name))
    n = F.regexp_replace(whole, r"[\s_\-\.\(\)\[\]#]+", " ")
    n = F.regexp_replace(n, r"\b(copy|clone|backup|old|new|test|tmp|v[0-9]*)\b", " ")
    n = F.regexp_replace(n, r"(?<=[^0-9 ])(?=[0-9])", " ")
    n = F.trim(F.regexp_replace(F.regexp_replace(n, r"\b0+(?=[0-9])", ""), " +", " "))
    return F.when(n == "", whole).otherwise(n)


def job_name_families(pages: DataFrame) -> DataFrame:
    """Families of jobs with near-identical names, per capture.

    Jobs fall in one family when their names agree after dropping case,
    digits, separators and copy markers. ``distinct_settings`` counts the
    different (format, schedule, time zone, timeout) combinations in the
    family: 1 means the family members are copies of one job. One aggregate;
    families of a single job are left out.
    """
    jobs = normalized(pages, "jobs").where(F.col("job_name").isNotNull())
    settings = F.to_json(F.struct("job_type", "job_format", "cron_schedule", "timezone", "timeout_seconds"),
                         {"ignoreNullFields": "false"})
    keyed = jobs.select(*CAP, "job_name", name_family(F.col("job_name")).alias("family"), settings.alias("settings"))
    g = keyed.groupBy(*CAP, "family").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("job_name").alias("distinct_names"),
        F.count_distinct("settings").alias("distinct_settings"),
        F.min("job_name").alias("first_name"),
        F.max("job_name").alias("last_name"),
    )
    return g.where(F.col("jobs") > 1)


def run_job_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_name_families(read_listing_pages(spark, data_dir))
