"""Quality of the raw listing captures: failed fetches, bad records, repeats, paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.functions.json import json_type
from snapshot_audit.plans.kinds import KINDS
from snapshot_audit.plans.listings import (
    PAGE_KEY,
    effective_pages,
    envelope_records,
    listing_records,
    page_records,
    parsed_body,
    quarantine,
    select_pages,
)
from snapshot_audit.sources import read_listing_pages

GROUP = ["workspace", "captured_at", "kind"]


def page_stats(eff: DataFrame) -> DataFrame:
    """Per (workspace, captured_at, kind): fetch and page counts of effective_pages rows."""
    delay = F.floor(
        (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("first_fetched_at"))) / F.lit(1_000_000)
    )
    return eff.groupBy(*GROUP).agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum("error_fetches").cast("bigint").alias("error_fetches"),
        F.sum("malformed_fetches").cast("bigint").alias("malformed_fetches"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("fetches") > 1).alias("retried_pages"),
        F.count_if(F.col("failed")).alias("failed_pages"),
        F.max(F.when(~F.col("failed"), delay)).cast("bigint").alias("max_retry_delay_s"),
    )


def listing_quality_report(pages: DataFrame) -> DataFrame:
    """Per capture and kind: fetches, errors, malformed bodies, retries and failed pages."""
    return page_stats(effective_pages(pages, with_doc=False))


def run_listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_quality_report(read_listing_pages(spark, data_dir))


def capture_freshness(pages: DataFrame) -> DataFrame:
    """Age of every page's effective fetch, in whole seconds after the capture began.

    A large age means that the page was retried long after the rest; failed
    pages have none.
    """
    age = (F.unix_micros("fetched_at") - F.unix_micros("captured_at")) / F.lit(1_000_000)
    return effective_pages(pages, with_doc=False).select(*PAGE_KEY, F.floor(age).cast("bigint").alias("age_s"), "fetches")


def run_capture_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_freshness(read_listing_pages(spark, data_dir))


def quarantined_records(pages: DataFrame) -> DataFrame:
    """Every record failing its kind's strict check, with the first failing field."""
    return quarantine(listing_records(pages, list(KINDS)))


def run_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_records(read_listing_pages(spark, data_dir))


def record_digest(record: Column) -> Column:
    """SHA-256 of a record and its page's capture, kind and listed path; equal JSON has equal canonical text."""
    place = F.to_json(F.struct(*GROUP, "listed_path"))
    return F.unhex(F.sha2(F.concat(place, F.to_json(record)), 256))


def duplicate_records(pages: DataFrame) -> DataFrame:
    """Records occurring more than once within a capture, kind (and listed path).

    Records are compared as parsed JSON through the VARIANT's canonical text
    (object keys in sorted order, no spacing). Only digests are shuffled and
    counted, so that a task holds no bodies; the texts of repeated records are
    then read from one page each. Copies of one record collapse in the partial
    aggregate before the shuffle, so a record repeated across a third of all
    pages costs one row per task.
    """
    digests = F.transform(envelope_records(F.col("doc"), F.col("kind")), record_digest)
    eff = effective_pages(select_pages(pages, list(KINDS)), kept=digests).where(~F.col("failed"))
    per_page = eff.select("page_id", "page_no", F.explode("doc").alias("digest")).groupBy("digest", "page_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("page_id").alias("page_id")
    )
    repeated = per_page.groupBy("digest").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("page_id")
    ).where(F.col("copies") > 1)
    # Bodies pass by the table of repeated records; they are neither sorted nor kept.
    holders = pages.join(repeated.select("page_id").distinct().hint("shuffle_hash"), "page_id", "left_semi")
    records = holders.select(*GROUP, "listed_path", parsed_body().alias("doc")).select(
        *GROUP, "listed_path", F.explode(envelope_records(F.col("doc"), F.col("kind"))).alias("rec")
    )
    texts = records.select(*GROUP, "listed_path", F.to_json("rec").alias("record"), record_digest(F.col("rec")).alias("digest"))
    found = repeated.drop("page_id").hint("shuffle_hash").join(texts, "digest").dropDuplicates(["digest"])
    return found.select(*GROUP, "listed_path", "record", "copies", "pages")


def run_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_records(read_listing_pages(spark, data_dir))


PAGED_KINDS = ["users", "groups", "jobs"]


def _integer(v):
    return F.when(json_type(v) == "integer", F.try_variant_get(v, "$", "bigint"))


def paging_consistency(pages: DataFrame) -> DataFrame:
    """Did paged listings deliver what they announced and end properly?"""
    eff = effective_pages(select_pages(pages, PAGED_KINDS))
    doc = F.col("doc")
    total = _integer(doc["totalResults"])
    has_more = doc["has_more"]
    has_more_false = (json_type(has_more) == "boolean") & ~F.try_variant_get(has_more, "$", "boolean")
    scim_end = (_integer(doc["startIndex"]) + _integer(doc["itemsPerPage"]) - 1) >= total
    ends = F.when(F.col("kind") == "jobs", has_more_false).otherwise(scim_end)
    per_page = eff.select(
        *PAGE_KEY,
        "failed",
        "fetches",
        "error_fetches",
        F.when(F.col("kind") == "jobs", F.lit(None).cast("bigint")).otherwise(total).alias("total"),
        F.coalesce(~F.col("failed") & ends, F.lit(False)).alias("ends"),
    )
    page_side = per_page.groupBy(*GROUP).agg(
        F.max("total").alias("declared_total"),
        F.max_by("ends", "page_no").alias("ended"),
        F.count_if(F.col("failed")).alias("failed_pages"),
    )
    recs = page_records(eff).select(*GROUP, F.to_json("rec").alias("record"))
    per_record = recs.groupBy(*GROUP, "record").agg(F.count(F.lit(1)).alias("n"))
    record_side = per_record.groupBy(*GROUP).agg(
        F.sum("n").cast("bigint").alias("received"), F.count(F.lit(1)).alias("distinct_received")
    )
    j = page_side.join(record_side, GROUP, "left")
    return j.select(
        *GROUP,
        "declared_total",
        F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.col("distinct_received"), F.lit(0)).cast("bigint").alias("distinct_received"),
        F.coalesce(F.col("ended"), F.lit(False)).alias("ended"),
        F.col("failed_pages").cast("bigint").alias("failed_pages"),
    )


def run_paging_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging_consistency(read_listing_pages(spark, data_dir))
