"""Streaming ingest of listing pages and a live migration monitor.

Fetch rows arrive in any order and a page may be fetched again later. Each
micro-batch parses its bodies once and appends, split by workspace and capture:

* ``fetches``      -- every fetch of the batch without its body, with a ``valid``
  flag and the number of its records;
* ``typed/<kind>`` -- normalized rows of the batch's valid fetches, tagged with
  the fetch's page_id;
* ``quarantine``   -- records of valid fetches failing their strict check.

A page's effective fetch is decided on read: the latest valid fetch in the
fetch log. Typed rows and quarantined records count only for that fetch's
page_id, so a later effective fetch replaces the records of an earlier one. A
fetch that is delivered again counts once: within a batch it is dropped, and of
several batches one counts.
Pages without an effective fetch are the failed ones. Summaries and verdicts
come from these tables; no body is parsed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.operators.bag import bag_union
from snapshot_audit.plans.captures import SOURCE_PREFIX, TARGET_PREFIX, Capture
from snapshot_audit.plans.kinds import KINDS
from snapshot_audit.plans.listings import PAGE_KEY, envelope_records, page_records, parsed_body, quarantine
from snapshot_audit.plans.objects import USERS_ROOT
from snapshot_audit.plans.reconcile import pages_by_check, verdicts_from_contributions
from snapshot_audit.sources.tables import LISTING_PAGES_SCHEMA, table_path
from snapshot_audit.sources.versions import complete_folders, next_version
from snapshot_audit.streaming.common import read_batches, run_to_end, state_root, stream_input, write_batch

FETCH_SCHEMA = (
    "page_id bigint, kind string, listed_path string, page_no int, fetched_at timestamp, status int, "
    "valid boolean, n_records int, workspace string, captured_at timestamp"
)
QUARANTINE_SCHEMA = (
    "page_id bigint, kind string, field string, reason string, record string, workspace string, captured_at timestamp"
)
VERDICT_SCHEMA = "check_name string, missing_rows bigint, quarantined bigint, verdict string"
GROUP = ["workspace", "captured_at", "kind"]
CAPTURE = ("workspace", "captured_at")


def typed_schema(kind: str) -> str:
    extra = ", listed_path string" if kind == "objects" else ""
    return f"page_id bigint{extra}, {KINDS[kind].ddl}, workspace string, captured_at timestamp"


def each_fetch_once(batch: DataFrame) -> DataFrame:
    """``batch`` without repeated rows of a fetch; bodies are shuffled only where there are any."""
    repeated = batch.where("page_id IS NOT NULL").groupBy("page_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("page_id")
    if repeated.isEmpty():
        return batch
    single = batch.join(repeated, "page_id", "left_anti")
    return single.unionByName(batch.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"]))


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch of raw fetch rows to the ingest tables."""
    fetches = each_fetch_once(batch).withColumn("doc", parsed_body()).drop("body").persist()
    valid = F.col("doc").isNotNull()
    n_records = F.coalesce(F.size(envelope_records(F.col("doc"), F.col("kind"))), F.lit(0))
    log = fetches.withColumn("valid", valid).withColumn("n_records", F.when(valid, n_records).otherwise(0).cast("int"))
    recs = page_records(fetches.withColumn("failed", ~valid)).persist()
    try:
        write_batch(log.drop("doc"), f"{root}/fetches", batch_id, CAPTURE)
        for kind, spec in KINDS.items():
            keep = ["page_id", *CAPTURE] + (["listed_path"] if kind == "objects" else [])
            checked = recs.where(F.col("kind") == kind).where(spec.check.failure("rec").isNull())
            write_batch(checked.select(*keep, *spec.output_columns("rec")), f"{root}/typed/{kind}", batch_id, CAPTURE)
        write_batch(quarantine(recs), f"{root}/quarantine", batch_id, CAPTURE)
    finally:
        recs.unpersist()
        fetches.unpersist()


def start_ingest(spark: SparkSession, source_path: str, root: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, on_batch=None):
    """Start the ingest stream; ``on_batch(spark, root, batch_id)`` runs after every batch."""
    raw = stream_input(spark, source_path, LISTING_PAGES_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, root)
        if on_batch is not None:
            on_batch(batch.sparkSession, root, batch_id)

    writer = raw.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def page_states(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the effective fetch's page_id, batch and record count, from the
    stored flags of the fetch log (no body is parsed)."""
    log = read_batches(spark, f"{root}/fetches", FETCH_SCHEMA)
    agg = log.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct("page_id", "batch_id", "n_records"), F.when(F.col("valid"), F.struct("fetched_at", "page_id", "batch_id")))
        .alias("eff"),
        F.count_distinct("page_id").alias("fetches"),
    )
    return agg.select(
        *PAGE_KEY,
        F.col("eff.page_id").alias("page_id"),
        F.col("eff.batch_id").alias("batch_id"),
        F.col("eff.n_records").alias("n_records"),
        F.col("eff").isNull().alias("failed"),
        "fetches",
    )


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages none of whose fetches succeeded so far, and how often they were fetched."""
    return page_states(spark, root).where("failed").select(*PAGE_KEY, "fetches")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (workspace, captured_at, kind): pages, failed pages, records, loaded, quarantined."""
    pages = page_states(spark, root).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("failed")).alias("failed_pages"),
        F.sum("n_records").alias("records"),
    )
    bad = current_quarantine(spark, root).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("quarantined"))
    records, quarantined = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("records", "quarantined"))
    return pages.join(bad, GROUP, "left").select(
        *GROUP, "pages", "failed_pages",
        records.alias("records"), (records - quarantined).alias("loaded"), quarantined.alias("quarantined"),
    )


def of_effective(rows: DataFrame, states: DataFrame) -> DataFrame:
    """The stored ``rows`` of the effective fetches of ``states``, as one batch delivered them."""
    return rows.join(states.where(~F.col("failed")).select("page_id", "batch_id"), ["page_id", "batch_id"], "left_semi")


def current_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records of the current effective fetches."""
    q = read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    return of_effective(q, page_states(spark, root)).drop("batch_id")


def current_rows(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The typed table of a kind as it stands: rows of effective fetches only.

    Rows of a fetch that a later one replaced stay in the files and are left out here.
    """
    typed = read_batches(spark, f"{root}/typed/{kind}", typed_schema(kind))
    return of_effective(typed, page_states(spark, root)).drop("page_id", "batch_id")


def ingested_rows(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest every available page, then return the current rows of all kinds as JSON objects."""
    root = state_root(spark, "ingested_rows", data_dir, state_dir)
    run_to_end(start_ingest(spark, table_path(data_dir, "listing_pages"), root))
    parts = []
    for kind in KINDS:
        rows = current_rows(spark, root, kind)
        fields = F.struct(*[c for c in rows.columns if c not in ("workspace", "captured_at")])
        parts.append(rows.select(
            F.lit(kind).alias("kind"), "workspace", "captured_at",
            F.to_json(fields, {"ignoreNullFields": "false"}).alias("row_json"),
        ))
    return bag_union(parts)


def ingest_listing_pages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest every available listing page, list the pages still failed, then summarise what was loaded."""
    root = state_root(spark, "ingest_listing_pages", data_dir, state_dir)
    run_to_end(start_ingest(spark, table_path(data_dir, "listing_pages"), root))
    report = f"{root}/failed_pages"
    failed_pages(spark, root).write.parquet(next_version(report, len(complete_folders(spark, f"{report}/*"))))
    return ingest_summary(spark, root)


# -- live verdicts ----------------------------------------------------------------


def _sides_from_log(spark: SparkSession, root: str, source: str | None, target: str | None):
    log = read_batches(spark, f"{root}/fetches", FETCH_SCHEMA)
    rows = log.groupBy("workspace").agg(F.max(F.unix_micros("captured_at")).alias("us")).collect()
    latest = {r["workspace"]: Capture(r["workspace"], int(r["us"])) for r in rows if r["workspace"] is not None}

    def pick(value, prefix):
        if value is not None:
            return latest.get(value)
        found = sorted(w for w in latest if w.startswith(prefix))
        return latest[found[0]] if len(found) == 1 else None

    return pick(source, SOURCE_PREFIX), pick(target, TARGET_PREFIX)


def verdicts_from_state(spark: SparkSession, root: str, source: str | None = None,
                        target: str | None = None) -> DataFrame | None:
    """Verdicts over the pages ingested so far; None until both sides have arrived.

    Only the slices of the two latest captures are read.
    """
    src, tgt = _sides_from_log(spark, root, source, target)
    if src is None or tgt is None:
        return None
    both = src.predicate() | tgt.predicate()
    typed = {kind: read_batches(spark, f"{root}/typed/{kind}", typed_schema(kind)).where(both) for kind in KINDS}
    states = page_states(spark, root).where(both)
    listed = typed["objects"].where((F.col("listed_path") == USERS_ROOT) & (F.col("file_type") == "DIRECTORY"))
    homes = (
        of_effective(listed, states)
        .select(*CAPTURE, F.col("file_path").alias("home")).distinct()
    )
    page_checks = pages_by_check(states, homes)
    rows = bag_union([
        rows.select(
            "page_id", "batch_id", F.lit(False).alias("bad"), F.to_json(F.struct(*KINDS[kind].column_names), {"ignoreNullFields": "false"}).alias("key"),
            (F.col("file_type") != "DIRECTORY" if kind == "objects" else F.lit(True)).alias("is_file"),
        )
        for kind, rows in typed.items()
    ] + [
        read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).where(both)
        .select("page_id", "batch_id", F.lit(True).alias("bad"), F.lit(None).cast("string").alias("key"), F.lit(False).alias("is_file"))
    ])
    compared = (F.col("check_name") != "user_notebooks") | (F.col("in_home") & F.col("is_file"))
    record_rows = rows.join(page_checks.where("NOT failed"), ["page_id", "batch_id"]).select(
        *CAPTURE, "check_name", "bad", F.when(compared, F.col("key")).alias("key")
    )
    return verdicts_from_contributions(page_checks, record_rows, src, tgt)


def stream_migration_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             source: str | None = None, target: str | None = None) -> DataFrame:
    """Keep the eight verdicts current while pages arrive; returns the final verdicts.

    Every micro-batch adds the verdicts after it to ``<state>/verdicts``; the
    latest capture of a side is the latest one any row has arrived for.
    """
    root = state_root(spark, "stream_migration_monitor", data_dir, state_dir)

    def refresh(session: SparkSession, r: str, batch_id: int) -> None:
        v = verdicts_from_state(session, r, source, target)
        if v is not None:
            write_batch(v, f"{r}/verdicts", batch_id)

    run_to_end(start_ingest(spark, table_path(data_dir, "listing_pages"), root, on_batch=refresh))
    verdicts = read_batches(spark, f"{root}/verdicts", VERDICT_SCHEMA)
    last = verdicts.agg(F.max("batch_id")).first()[0]
    if last is None:
        raise ValueError("no capture of the source or of the target has arrived")
    return verdicts.where(F.col("batch_id") == last).drop("batch_id")
