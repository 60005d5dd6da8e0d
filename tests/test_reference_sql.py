"""The exact reports against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from compare import assert_same_bag
from snapshot_audit.plans.captures import resolve_sides
from snapshot_audit.plans.listings import effective_pages, select_pages
from snapshot_audit.sources import read_listing_pages
from snapshot_audit.plans import (
    catalog,
    commits,
    decisions,
    drift,
    identity,
    inventory,
    listings,
    objects,
    oracle,
    quality,
    reconcile,
    reviews,
    sync,
)
from snapshot_audit.streaming import commits as stream_commits
from snapshot_audit.streaming import listings as stream_listings

REPORTS = {
    "catalog_tables": catalog.run_catalog_tables,
    "table_format": catalog.run_table_format,
    "commit_history": commits.run_scan_commit_history,
    "table_last_commit": commits.run_table_last_commit,
    "commit_activity_daily": commits.run_commit_activity_daily,
    "writer_activity": commits.run_writer_activity,
    "operation_mix": commits.run_operation_mix,
    "top_active_tables": commits.run_top_active_tables,
    "commit_version_gaps": commits.run_commit_version_gaps,
    "commit_clock_skew": commits.run_commit_clock_skew,
    "commit_file_lag": commits.run_commit_file_lag,
    "table_write_volume": commits.run_table_write_volume,
    "live_files_snapshot": commits.run_live_files_snapshot,
    "last_used_report": catalog.run_last_used_report,
    "stale_tables": catalog.run_stale_tables,
    "provider_mix": catalog.run_provider_mix,
    "dropped_from_report": catalog.run_dropped_from_report,
    "orphan_logs": catalog.run_orphan_logs,
    "table_schema_inventory": catalog.run_table_schema_inventory,
    "latest_review_decisions": reviews.run_latest_review_decisions,
    "listing_quality_report": quality.run_listing_quality_report,
    "normalize_users": listings.run_normalize_users,
    "normalize_groups": listings.run_normalize_groups,
    "normalize_secret_scopes": listings.run_normalize_secret_scopes,
    "normalize_instance_pools": listings.run_normalize_instance_pools,
    "normalize_clusters": listings.run_normalize_clusters,
    "normalize_jobs": listings.run_normalize_jobs,
    "normalize_workspace_objects": listings.run_normalize_workspace_objects,
    "user_homes": objects.run_user_homes,
    "user_home_files": objects.run_user_home_files,
    "diff_jobs": reconcile.run_diff_jobs,
    "diff_users": reconcile.run_diff_users,
    "diff_clusters": reconcile.run_diff_clusters,
    "diff_instance_pools": reconcile.run_diff_instance_pools,
    "diff_secret_scopes": reconcile.run_diff_secret_scopes,
    "missing_groups": reconcile.run_missing_groups,
    "diff_init_scripts": reconcile.run_diff_init_scripts,
    "diff_user_notebooks": reconcile.run_diff_user_notebooks,
    "validate_migration": reconcile.run_validate_migration,
    "pool_capacity_by_node_type": inventory.run_pool_capacity_by_node_type,
    "cluster_runtime_inventory": inventory.run_cluster_runtime_inventory,
    "object_counts_by_root": objects.run_object_counts_by_root,
    "unlisted_directories": objects.run_unlisted_directories,
    "orphan_homes": identity.run_orphan_homes,
    "inactive_user_homes": identity.run_inactive_user_homes,
    "table_owner_status": catalog.run_table_owner_status,
    "dangling_references": inventory.run_dangling_references,
    "approx_missing_counts": reconcile.run_approx_missing_counts,
    "drift_by_name": drift.run_drift_by_name,
    "field_drift": drift.run_field_drift,
    "snapshot_diff": reconcile.run_snapshot_diff,
    "union_listings": reconcile.run_union_listings,
    "export_pool_configs": sync.run_export_pool_configs,
    "plan_pool_sync": sync.run_plan_pool_sync,
    "approx_top_writers": commits.run_approx_top_writers,
    "stream_hourly_commits": stream_commits.stream_hourly_commits,
    "stream_last_commit": stream_commits.stream_last_commit,
    "stream_migration_monitor": stream_listings.stream_migration_monitor,
    "pool_sync_missing_only": sync.run_pool_sync_missing_only,
    "commit_rate_anomalies": commits.run_commit_rate_anomalies,
    "ingest_listing_pages": stream_listings.ingest_listing_pages,
    "notebook_tree_diff": objects.run_notebook_tree_diff,
    "capture_freshness": quality.run_capture_freshness,
    "retired_tables_in_use": decisions.run_retired_tables_in_use,
    "table_copy_manifest": decisions.run_table_copy_manifest,
}
# Queries whose result equals another query's reference SQL.
SQL_OF = {"stream_last_commit": "table_last_commit", "stream_migration_monitor": "validate_migration"}


FAILING_ON_FAILED_PAGES = {name for name in REPORTS if name.startswith("diff_") or name == "missing_groups"}


def _latest_captures_have_failed_pages(spark, data_dir) -> bool:
    pages = read_listing_pages(spark, data_dir)
    src, tgt = resolve_sides(pages)
    eff = effective_pages(select_pages(pages, captures=[src, tgt]))
    return eff.where(F.col("failed")).count() > 0


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    try:
        assert_same_bag(REPORTS[name](spark, data_dir), data_dir, oracle.reference_sql(SQL_OF.get(name, name)))
    except Exception as exc:
        # A check must fail when a page it reads never succeeded; SQL cannot say that.
        if name in FAILING_ON_FAILED_PAGES and "page without a successful fetch" in str(exc):
            assert _latest_captures_have_failed_pages(spark, data_dir)
        else:
            raise
