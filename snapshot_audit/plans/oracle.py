"""Reference SQL of the exact reports, for DuckDB over the raw tables.

Each ``sql/<name>.sql`` file states one report in plain SQL over the tables
registered under their own names (listing_pages, txn_log_lines,
metastore_tables, table_descriptions, table_reviews). A file may use another
file as a sub-query by writing its name in braces, e.g. ``{commit_history}``.
The tests run these with DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

SQL_NAMES = (
    "commit_history", "file_actions", "catalog_tables", "table_format", "table_last_commit",
    "commit_activity_daily", "writer_activity", "operation_mix", "top_active_tables",
    "commit_version_gaps", "commit_clock_skew", "commit_file_lag", "table_write_volume",
    "live_files_snapshot", "last_used_report", "stale_tables", "provider_mix",
    "dropped_from_report", "orphan_logs", "table_schema_inventory", "latest_review_decisions",
    "effective_pages", "listing_records", "listing_quality_report", "latest_captures",
    "normalize_users", "normalize_groups", "normalize_secret_scopes", "normalize_instance_pools",
    "normalize_clusters", "normalize_jobs", "normalize_workspace_objects", "user_homes", "user_home_files",
    "diff_jobs", "diff_users", "diff_clusters", "diff_instance_pools", "diff_secret_scopes",
    "missing_groups", "diff_init_scripts", "diff_user_notebooks", "validate_migration",
    "pool_capacity_by_node_type", "cluster_runtime_inventory", "object_counts_by_root", "unlisted_directories",
    "orphan_homes", "inactive_user_homes", "table_owner_status", "dangling_references", "approx_missing_counts",
    "named_rows", "drift_by_name", "field_drift", "snapshot_diff", "stream_hourly_commits", "union_listings",
    "pool_configs", "export_pool_configs", "plan_pool_sync", "approx_top_writers", "pool_sync_missing_only",
    "commit_rate_anomalies", "ingest_listing_pages", "notebook_tree_diff",
    "capture_freshness", "retired_tables_in_use", "table_copy_manifest",
)


def _raw(name: str) -> str:
    text = resources.files("snapshot_audit.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its sub-queries inlined."""
    text = _raw(name)
    for other in sorted(SQL_NAMES, key=len, reverse=True):
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, reference_sql(other))
    return text
