"""Readers of the raw audit inputs, always with a declared schema."""

from snapshot_audit.sources.tables import (
    LISTING_PAGES_SCHEMA,
    METASTORE_TABLES_SCHEMA,
    TABLE_DESCRIPTIONS_SCHEMA,
    TABLE_REVIEWS_SCHEMA,
    TXN_LOG_LINES_SCHEMA,
    read_listing_pages,
    read_metastore_tables,
    read_table,
    read_table_descriptions,
    read_table_reviews,
    read_txn_log_lines,
    table_path,
)

__all__ = [
    "LISTING_PAGES_SCHEMA",
    "METASTORE_TABLES_SCHEMA",
    "TABLE_DESCRIPTIONS_SCHEMA",
    "TABLE_REVIEWS_SCHEMA",
    "TXN_LOG_LINES_SCHEMA",
    "read_listing_pages",
    "read_metastore_tables",
    "read_table",
    "read_table_descriptions",
    "read_table_reviews",
    "read_txn_log_lines",
    "table_path",
]
