"""From raw listing fetches to typed resource tables.

A page of a listing is identified by (workspace, captured_at, kind,
listed_path, page_no), listed_path compared null-safely. The listing tool may
fetch a page several times: failures (429, 5xx), truncated bodies and plain
repeats. The *effective fetch* of a page is its latest fetch by fetched_at
with status 200 whose body is one JSON object; a page without one is failed.

Plan shape: one Parquet scan with the kind / capture filters pushed down, the
body parsed once into one VARIANT per record on the map side (only for status 200), and one
aggregation by page key whose partial (map-side) step keeps a single candidate
per page and partition. A page fetched very many times therefore never
gathers its fetches in one task. Queries over one kind check and type its
records before that aggregation, so typed rows are shuffled and bodies are not;
queries that need whole records unnest them behind it. All checks are built-in
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from snapshot_audit.functions.json import parse_object
from snapshot_audit.operators.partitioning import spread_small_input
from snapshot_audit.plans.captures import Capture, captures_predicate
from snapshot_audit.plans.kinds import KINDS, KindSpec
from snapshot_audit.sources import read_listing_pages

PAGE_KEY = ["workspace", "captured_at", "kind", "listed_path", "page_no"]
RECORD_COLUMNS = ["page_id", "workspace", "captured_at", "kind", "listed_path", "page_no", "rec"]
# Top-level keys by which a response says how many records there are and whether more follow.
PAGING_KEYS = ["totalResults", "startIndex", "itemsPerPage", "has_more"]
FAILURE_TYPE = "struct<field:string,reason:string>"


def select_pages(
    pages: DataFrame,
    kinds: list[str] | None = None,
    captures: list[Capture] | None = None,
    listed_paths: list[str] | None = None,
) -> DataFrame:
    """Filter fetches by kind, capture and listed path (all pushed to the scan)."""
    df = pages
    if kinds is not None:
        df = df.where(F.col("kind").isin(*kinds))
    if captures is not None:
        df = df.where(captures_predicate(captures))
    if listed_paths is not None:
        df = df.where(F.col("listed_path").isin(*listed_paths))
    return df


def parsed_body() -> Column:
    """Records and paging keys of a successful fetch's body; NULL when it is not one JSON object."""
    envelopes = sorted({spec.envelope for spec in KINDS.values()})
    return parse_object(F.when(F.col("status") == 200, F.col("body")), envelopes, PAGING_KEYS)


def typed_rows_sql(spec: KindSpec) -> str:
    """SQL text: array of the typed columns of the records in ``doc`` that pass the kind's strict check."""
    columns = ", ".join(f"'{name}', {value}" for name, value in zip(spec.column_names, spec.column_sql("rec")))
    good = f"filter(doc.`{spec.envelope}`, rec -> {spec.check.failure_sql('rec')} IS NULL)"
    return f"transform({good}, rec -> named_struct({columns}))"


def effective_pages(pages: DataFrame, with_doc: bool = True, typed: KindSpec | None = None, kept: Column | None = None) -> DataFrame:
    """One row per page with its effective fetch and fetch statistics.

    Columns: the page key, ``page_id`` / ``fetched_at`` / ``doc`` (the parsed
    body) of the effective fetch, all NULL for a failed page,
    ``failed``, and ``fetches``, ``error_fetches``, ``malformed_fetches``,
    ``first_fetched_at`` over all fetches of the page. Without ``with_doc`` the
    bodies are judged where they are read, ``doc`` is NULL, and only narrow rows
    are shuffled. With ``typed``, the kind of all ``pages``, ``doc`` holds the typed
    rows of the good records in place of the body; ``kind_rows`` unnests them. With
    ``kept``, ``doc`` holds that value, derived from the body and the page key.
    """
    fetches = spread_small_input(pages).select(*PAGE_KEY, "page_id", "fetched_at", "status", parsed_body().alias("doc"))
    ok = F.col("doc").isNotNull()
    if typed or not with_doc:
        kept = F.expr(typed_rows_sql(typed)) if typed else F.lit(None)
    if kept is not None:
        fetches = fetches.select(*PAGE_KEY, "page_id", "fetched_at", "status", ok.alias("ok"), kept.alias("doc"))
        ok = F.col("ok")
    agg = fetches.groupBy(*PAGE_KEY).agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "doc"),
            F.when(ok, F.struct("fetched_at", "page_id")),
        ).alias("eff"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") != 200).alias("error_fetches"),
        F.count_if((F.col("status") == 200) & ~ok).alias("malformed_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return agg.select(
        *PAGE_KEY,
        F.col("eff.page_id").alias("page_id"),
        F.col("eff.fetched_at").alias("fetched_at"),
        F.col("eff.doc").alias("doc"),
        F.col("eff").isNull().alias("failed"),
        "fetches",
        "error_fetches",
        "malformed_fetches",
        "first_fetched_at",
    )


def require_no_failed(eff: DataFrame, what: str) -> DataFrame:
    """Make the query fail at run time when any page in ``eff`` is failed.

    The assertion becomes the ``failed`` column itself: every consumer
    filters on it, so it is evaluated for every page even when the consumer
    only counts rows, and no other filter can drop failed pages first.
    """
    message = F.format_string(
        f"{what}: page without a successful fetch: %s %s %s %s page %s",
        F.col("workspace"),
        F.col("captured_at").cast("string"),
        F.col("kind"),
        F.coalesce(F.col("listed_path"), F.lit("-")),
        F.col("page_no").cast("string"),
    )
    checked = F.coalesce(F.assert_true(~F.col("failed"), message).cast("boolean"), F.lit(False))
    return eff.withColumn("failed", checked)


def envelope_records(doc: Column, kind: Column) -> Column:
    """array<variant> of the records under the envelope key of ``kind``."""
    expr = None
    for spec in KINDS.values():
        arr = doc[spec.envelope]
        expr = F.when(kind == spec.kind, arr) if expr is None else expr.when(kind == spec.kind, arr)
    return expr


def page_records(eff: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of every effective page, repeats kept; ``keep`` names further page columns."""
    return eff.where(~F.col("failed")).select(
        "page_id",
        *PAGE_KEY,
        *keep,
        F.explode(envelope_records(F.col("doc"), F.col("kind"))).alias("rec"),
    ).select(*keep, *RECORD_COLUMNS)


def listing_records(
    pages: DataFrame,
    kinds: list[str],
    captures: list[Capture] | None = None,
    listed_paths: list[str] | None = None,
    fail_on_failed_pages: str | None = None,
) -> DataFrame:
    """Records of the selected pages; optionally fail when a page is failed."""
    eff = effective_pages(select_pages(pages, kinds, captures, listed_paths))
    if fail_on_failed_pages:
        eff = require_no_failed(eff, fail_on_failed_pages)
    return page_records(eff)


def record_failure_sql(kinds: list[str] | None = None, rec: str = "rec", kind: str = "kind") -> str:
    """SQL text: the first failing rule of the record's kind, or NULL for a good record."""
    branches = " ".join(
        f"WHEN {kind} = '{name}' THEN {KINDS[name].check.failure_sql(rec)}" for name in (kinds or list(KINDS))
    )
    return f"CAST(CASE {branches} END AS {FAILURE_TYPE})"


def record_failure(kinds: list[str] | None = None, rec: str = "rec", kind: str = "kind") -> Column:
    """First failing rule of the kind's strict check, or NULL (one parsed expression)."""
    return F.expr(record_failure_sql(kinds, rec, kind))


def with_failure(records: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    return records.withColumn("failure", record_failure(kinds))


def good_records(records: DataFrame) -> DataFrame:
    """Records of any kind that pass their kind's strict check."""
    return records.where(record_failure().isNull())


def by_kind(value_sql) -> Column:
    """One column over records of all kinds; ``value_sql(spec)`` is the SQL text for a kind."""
    return F.expr("CASE " + " ".join(f"WHEN kind = '{k}' THEN {value_sql(spec)}" for k, spec in KINDS.items()) + " END")


def normalize(records: DataFrame, spec: KindSpec, keep: list[str] | None = None) -> DataFrame:
    """Typed rows of the records that pass the kind's strict check."""
    keep = ["workspace", "captured_at"] if keep is None else keep
    checked = records.where(F.col("kind") == spec.kind).where(spec.check.failure("rec").isNull())
    return checked.select(*keep, *spec.output_columns("rec"))


def kind_rows(eff: DataFrame, spec: KindSpec, keep: Sequence[str]) -> DataFrame:
    """Typed rows of the effective pages of one kind, with the page columns ``keep``.

    ``eff`` comes from ``effective_pages``, with typed rows of that kind or with bodies.
    """
    if isinstance(eff.schema["doc"].dataType, ArrayType):
        # Spark drops pages without rows before any filter here, so the rows themselves depend on failed.
        return eff.select(*keep, F.inline(F.when(~F.col("failed"), F.col("doc"))))
    return normalize(page_records(eff), spec, list(keep))


def normalized(
    pages: DataFrame,
    kind: str,
    captures: list[Capture] | None = None,
    listed_paths: list[str] | None = None,
    fail_on_failed_pages: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    spec = KINDS[kind]
    if keep is None:
        keep = ["workspace", "captured_at"] + (["listed_path"] if kind == "objects" else [])
    eff = effective_pages(select_pages(pages, [kind], captures, listed_paths), typed=spec)
    if fail_on_failed_pages:
        eff = require_no_failed(eff, fail_on_failed_pages)
    return kind_rows(eff, spec, keep)


def quarantine(records: DataFrame, kinds: list[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Records failing their kind's strict check, with the first failing field; ``keep`` names further columns."""
    return (
        with_failure(records, kinds)
        .where(F.col("failure").isNotNull())
        .select(
            *keep,
            "page_id",
            "workspace",
            "captured_at",
            "kind",
            F.col("failure.field").alias("field"),
            F.col("failure.reason").alias("reason"),
            F.to_json("rec").alias("record"),
        )
    )


# -- queries ---------------------------------------------------------------


def scan_listing(pages: DataFrame, kind: str | None) -> DataFrame:
    """Records of the effective pages of one kind (every kind for None), as JSON text.

    Repeats on one page or across pages are kept; failed pages yield nothing.
    """
    recs = listing_records(pages, list(KINDS) if kind is None else [kind])
    return recs.select(
        "page_id", "workspace", "captured_at", "kind", "listed_path", "page_no",
        F.to_json("rec").alias("record"),
    )


def run_scan_listing(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Records of one kind, or of every kind when ``kind`` is not given."""
    return scan_listing(read_listing_pages(spark, data_dir), kind)


def normalize_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind for every capture (and listed path, for objects)."""
    return normalized(pages, kind)


def run_normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "users")


def run_normalize_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "groups")


def run_normalize_secret_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "secret_scopes")


def run_normalize_instance_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "instance_pools")


def run_normalize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "clusters")


def run_normalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "jobs")


def run_normalize_workspace_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_kind(read_listing_pages(spark, data_dir), "objects")
