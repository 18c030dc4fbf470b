"""Each job against reference SQL run by DuckDB over the same landed tables."""

import pytest

from inventa.plans import analysis, capacity, followup, history, inventory, provisioning, quality, refresh, tables
from tests.oracle import assert_same

CASES = {
    "capacity_refresh_load": (capacity.capacity_refresh_load_job, capacity.CAPACITY_REFRESH_LOAD_SQL),
    "refresh_request_followup": (followup.refresh_request_followup_job, followup.REFRESH_REQUEST_FOLLOWUP_SQL),
    "grant_right_changes": (provisioning.grant_right_changes_job, provisioning.GRANT_RIGHT_CHANGES_SQL),
    "refresh_trigger_failures": (refresh.refresh_trigger_failures_job, refresh.REFRESH_TRIGGER_FAILURES_SQL),
    "capacity_workspace_counts": (provisioning.capacity_workspace_counts_job, provisioning.CAPACITY_WORKSPACE_COUNTS_SQL),
    "table_overwrite": (tables.table_overwrite_job, tables.TABLE_OVERWRITE_SQL),
    "compact_write": (tables.compact_write_job, tables.COMPACT_WRITE_SQL),
    "workspace_reports": (tables.workspace_reports_job, tables.WORKSPACE_REPORTS_SQL),
    "workspace_links": (tables.workspace_links_job, tables.WORKSPACE_LINKS_SQL),
    "dataset_history_merge": (tables.dataset_history_merge_job, tables.DATASET_HISTORY_MERGE_SQL),
    "first_child_per_workspace": (inventory.first_child_per_workspace_job, inventory.FIRST_CHILD_PER_WORKSPACE_SQL),
    "refresh_outcome": (refresh.refresh_outcome_job, refresh.REFRESH_OUTCOME_SQL),
    "peak_refresh_concurrency": (history.peak_refresh_concurrency_job, history.PEAK_REFRESH_CONCURRENCY_SQL),
    "workspace_asset_counts": (analysis.workspace_asset_counts_job, analysis.WORKSPACE_ASSET_COUNTS_SQL),
    "orphan_reports": (analysis.orphan_reports_job, analysis.ORPHAN_REPORTS_SQL),
    "unused_datasets": (analysis.unused_datasets_job, analysis.UNUSED_DATASETS_SQL),
    "empty_workspaces": (analysis.empty_workspaces_job, analysis.EMPTY_WORKSPACES_SQL),
    "duplicate_workspace_names": (analysis.duplicate_workspace_names_job, analysis.DUPLICATE_WORKSPACE_NAMES_SQL),
    "cross_workspace_reports": (analysis.cross_workspace_reports_job, analysis.CROSS_WORKSPACE_REPORTS_SQL),
    "dataset_url_mismatch": (analysis.dataset_url_mismatch_job, analysis.DATASET_URL_MISMATCH_SQL),
    "report_lineage": (analysis.report_lineage_job, analysis.REPORT_LINEAGE_SQL),
    "asset_catalog": (analysis.asset_catalog_job, analysis.ASSET_CATALOG_SQL),
    "inventory_changes": (analysis.inventory_changes_job, analysis.INVENTORY_CHANGES_SQL),
    "inventory_null_report": (analysis.inventory_null_report_job, analysis.INVENTORY_NULL_REPORT_SQL),
    "envelope_unnest": (inventory.envelope_unnest_job, inventory.ENVELOPE_UNNEST_SQL),
    "response_rejects": (inventory.response_rejects_job, inventory.RESPONSE_REJECTS_SQL),
    "json_records_scan": (inventory.json_records_scan_job, inventory.JSON_RECORDS_SCAN_SQL),
    "null_or_empty_check": (quality.null_or_empty_check_job, quality.NULL_OR_EMPTY_CHECK_SQL),
    "check_columns": (quality.check_columns_job, quality.CHECK_COLUMNS_SQL),
    "workspace_create_requests": (provisioning.workspace_create_requests_job, provisioning.WORKSPACE_CREATE_REQUESTS_SQL),
    "created_workspace_ids": (provisioning.created_workspace_ids_job, provisioning.CREATED_WORKSPACE_IDS_SQL),
    "capacity_list": (provisioning.capacity_list_job, provisioning.CAPACITY_LIST_SQL),
    "capacity_assignment_requests": (
        provisioning.capacity_assignment_requests_job, provisioning.CAPACITY_ASSIGNMENT_REQUESTS_SQL),
    "access_grant_requests": (provisioning.access_grant_requests_job, provisioning.ACCESS_GRANT_REQUESTS_SQL),
    "workspace_access_list": (provisioning.workspace_access_list_job, provisioning.WORKSPACE_ACCESS_LIST_SQL),
    "workspace_admins": (provisioning.workspace_admins_job, provisioning.WORKSPACE_ADMINS_SQL),
    "missing_grants": (provisioning.missing_grants_job, provisioning.MISSING_GRANTS_SQL),
    "principal_access_summary": (provisioning.principal_access_summary_job, provisioning.PRINCIPAL_ACCESS_SUMMARY_SQL),
    "refresh_schedule": (refresh.refresh_schedule_job, refresh.REFRESH_SCHEDULE_SQL),
    "latest_refresh": (refresh.latest_refresh_job, refresh.LATEST_REFRESH_SQL),
    "refresh_requests": (refresh.refresh_requests_job, refresh.REFRESH_REQUESTS_SQL),
    "unresolved_refresh_targets": (refresh.unresolved_refresh_targets_job, refresh.UNRESOLVED_REFRESH_TARGETS_SQL),
    "refresh_trigger_status": (refresh.refresh_trigger_status_job, refresh.REFRESH_TRIGGER_STATUS_SQL),
    "refresh_run_status": (refresh.refresh_run_status_job, refresh.REFRESH_RUN_STATUS_SQL),
    "refresh_completion": (refresh.refresh_completion_batch_job, refresh.REFRESH_COMPLETION_SQL),
    "dataset_fetch_requests": (refresh.dataset_fetch_requests_job, refresh.DATASET_FETCH_REQUESTS_SQL),
    "dataset_refresh_properties": (refresh.dataset_refresh_properties_job, refresh.DATASET_REFRESH_PROPERTIES_SQL),
    "refresh_error_messages": (history.refresh_error_messages_job, history.REFRESH_ERROR_MESSAGES_SQL),
    "refresh_failure_rate": (history.refresh_failure_rate_job, history.REFRESH_FAILURE_RATE_SQL),
    "refresh_duration_stats": (history.refresh_duration_stats_job, history.REFRESH_DURATION_STATS_SQL),
    "top_failing_datasets": (history.top_failing_datasets_job, history.TOP_FAILING_DATASETS_SQL),
    "error_catalog": (history.error_catalog_job, history.ERROR_CATALOG_SQL),
    "stale_datasets": (history.stale_datasets_job, history.STALE_DATASETS_SQL),
    "unscheduled_datasets": (history.unscheduled_datasets_job, history.UNSCHEDULED_DATASETS_SQL),
    "schedule_slot_load": (history.schedule_slot_load_job, history.SCHEDULE_SLOT_LOAD_SQL),
    "refresh_gaps": (history.refresh_gaps_job, history.REFRESH_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, roots, name, which):
    if which not in roots:
        pytest.skip("no such data folder")
    job, sql = CASES[name]
    root = roots[which]
    assert_same(job(spark, root), root, sql)
