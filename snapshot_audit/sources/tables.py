"""Declared schemas and readers of the five raw input tables.

Each table is stored as Parquet under ``<data_dir>/<name>.parquet`` (a file or
a folder of part files). Reading with a declared schema means no inference
pass over the files and a stable plan; column pruning and filter pushdown
still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per fetch of one page of a listing response.
LISTING_PAGES_SCHEMA = (
    "page_id bigint, workspace string, captured_at timestamp, kind string, listed_path string, "
    "page_no int, fetched_at timestamp, status int, body string"
)

# One row per line of a table's transaction log file.
TXN_LOG_LINES_SCHEMA = "log_file string, line_no int, line string, file_modified_at timestamp"

# One row per table listed by the metastore.
METASTORE_TABLES_SCHEMA = "db_name string, table_name string, is_temporary boolean"

# Extended description rows of metastore tables.
TABLE_DESCRIPTIONS_SCHEMA = (
    "db_name string, table_name string, pos int, col_name string, data_type string, comment string"
)

# Owner decisions on lake tables.
TABLE_REVIEWS_SCHEMA = (
    "review_id bigint, db_name string, table_name string, decision string, reviewer string, "
    "reviewed_at timestamp, note string"
)

SCHEMAS = {
    "listing_pages": LISTING_PAGES_SCHEMA,
    "txn_log_lines": TXN_LOG_LINES_SCHEMA,
    "metastore_tables": METASTORE_TABLES_SCHEMA,
    "table_descriptions": TABLE_DESCRIPTIONS_SCHEMA,
    "table_reviews": TABLE_REVIEWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pin_settings(spark: SparkSession) -> None:
    """Set what results depend on: UTC for day, week, month and hour buckets and the
    report text of timestamps, and the last value for a key that a JSON object repeats."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    pin_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def read_txn_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_log_lines")


def read_metastore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metastore_tables")


def read_table_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_descriptions")


def read_table_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_reviews")
