"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan, run_sql
from wardpulse.plans.api import (
    api_outages,
    api_reconcile,
    api_store_upsert,
    delivery_retry,
    delivery_retry_queue,
)
from wardpulse.plans.api_sql import (
    API_OUTAGES,
    MERGED_STORE,
    RETRY_OUTCOMES,
    RETRY_QUEUE,
    STORE_FINDINGS,
)
from wardpulse.plans.decision_log import (
    decision_csv_export,
    decision_episodes,
    decision_history,
    decision_rollup,
    latest_decisions,
    unattended_followup,
    zone_status_board,
)
from wardpulse.plans.decision_log_sql import (
    DECISION_EPISODES,
    DECISION_HISTORY,
    DECISION_ROLLUP,
    EXPORTED_DECISIONS,
    LATEST_DECISIONS,
    UNATTENDED_FOLLOWUP,
    ZONE_STATUS_BOARD,
)
from wardpulse.plans.decisions import (
    decision_payloads,
    decisions_backfill,
    decisions_incremental_refresh,
    topic_decisions,
)
from wardpulse.plans.decisions_sql import (
    ARCHIVE_DECISIONS,
    ARCHIVE_PAYLOADS,
    DECISION_CHANGES,
    TOPIC_DECISIONS,
)
from wardpulse.plans.faults import duplicate_incident_groups, outage_areas
from wardpulse.plans.faults_sql import DUPLICATE_INCIDENT_GROUPS, OUTAGE_AREAS
from wardpulse.plans.health import consumer_lag, decision_latency, job_interruptions
from wardpulse.plans.health_sql import CONSUMER_LAG, DECISION_LATENCY, JOB_INTERRUPTIONS
from wardpulse.plans.incidents import (
    active_incidents,
    incident_correlate,
    incident_knock_on,
    incident_lifecycle,
    open_incident_backlog,
    resolution_time_percentiles,
)
from wardpulse.plans.incidents_sql import (
    ACTIVE_INCIDENTS,
    CORRELATED_SIGNALS,
    INCIDENT_KNOCK_ON,
    INCIDENT_LIFECYCLES,
    OPEN_INCIDENT_BACKLOG,
    RESOLUTION_TIME_PERCENTILES,
)
from wardpulse.plans.lateness import (
    late_reports,
    update_log_replay,
    watermark_culprits,
    watermark_delay_tradeoff,
)
from wardpulse.plans.lateness_sql import (
    LATE_REPORTS,
    UPDATE_LOG,
    WATERMARK_CULPRITS,
    WATERMARK_DELAY_TRADEOFF,
)
from wardpulse.plans.maps import nearby_active_events, report_heatmap, report_hotspots
from wardpulse.plans.maps_sql import (
    NEARBY_ACTIVE_EVENTS,
    REPORT_HEATMAP,
    REPORT_HOTSPOTS,
)
from wardpulse.plans.offsets import micro_batch_metrics, topic_offset_gaps
from wardpulse.plans.offsets_sql import MICRO_BATCH_METRICS, OFFSET_GAPS
from wardpulse.plans.placement import (
    nearest_zone,
    zone_assign,
    zone_mismatch_audit,
    zone_name_repair,
)
from wardpulse.plans.placement_sql import (
    ASSIGNED_ZONES,
    NEAREST_ZONES,
    REPAIRED_NAMES,
    ZONE_MISMATCHES,
)
from wardpulse.plans.reporters import reporter_activity, reporter_trust
from wardpulse.plans.reporters_sql import REPORTER_ACTIVITY, REPORTER_TRUST
from wardpulse.plans.reports import (
    message_key_drift,
    report_archive_merge,
    report_decode,
    report_quality_profile,
)
from wardpulse.plans.reports_sql import (
    DECODED_REPORTS,
    KEY_DRIFT,
    MERGED_ARCHIVE,
    QUALITY_PROFILE,
)
from wardpulse.plans.rule_audits import (
    consensus_reporter_audit,
    event_id_collisions,
    stale_decisions,
    time_to_consensus,
    undecided_windows,
    window_size_comparison,
)
from wardpulse.plans.rule_audits_sql import (
    CONSENSUS_REPORTER_AUDIT,
    EVENT_ID_COLLISIONS,
    STALE_DECISIONS,
    TIME_TO_CONSENSUS,
    UNDECIDED_WINDOWS,
    WINDOW_SIZE_COMPARISON,
)
from wardpulse.plans.volumes import report_surges, top_zones_daily
from wardpulse.plans.volumes_sql import REPORT_SURGES, TOP_ZONES_DAILY
from wardpulse.plans.zone_catalog import (
    zone_file_check,
    zone_file_load,
    zone_overlaps,
    zones_upsert,
)
from wardpulse.plans.zone_catalog_sql import (
    FILE_VALIDATION_RESULTS,
    LOADED_ZONES,
    MERGED_CATALOG,
    ZONE_OVERLAPS,
)
from wardpulse.streaming.acknowledgements import delivery_ack_stream
from wardpulse.streaming.acknowledgements_sql import ACKNOWLEDGED_DECISIONS
from wardpulse.streaming.alerts import unattended_timeout_stream
from wardpulse.streaming.alerts_sql import UNATTENDED_ALERTS
from wardpulse.streaming.decisions import (
    api_events_stream,
    decisions_stream,
    decisions_stream_restart,
)
from wardpulse.streaming.decisions_sql import (
    DECISIONS_ACROSS_RESTART,
    STREAMED_DECISIONS,
    STREAMED_PAYLOADS,
)
from wardpulse.streaming.intake import (
    report_dedup_stream,
    report_ingest_stream,
    topic_resume_stream,
)
from wardpulse.streaming.intake_sql import (
    INGEST_OUTCOMES,
    RESUMED_POSITIONS,
    UNIQUE_REPORTS,
)
from wardpulse.streaming.registry import incident_registry_stream
from wardpulse.streaming.registry_sql import INCIDENT_REGISTRY
from wardpulse.streaming.sessions import report_sessions_stream
from wardpulse.streaming.sessions_sql import REPORT_SESSIONS
from wardpulse.streaming.system import signals_to_api_stream
from wardpulse.streaming.system_sql import SIGNALLED_DECISIONS
from wardpulse.streaming.windows import (
    closed_windows_stream,
    current_decisions_stream,
    geo_decisions_stream,
    sliding_consensus_stream,
)
from wardpulse.streaming.windows_sql import (
    CLOSED_WINDOWS,
    CURRENT_DECISIONS,
    GEO_DECISIONS,
    SLIDING_CONSENSUS,
)

JOB_SQL = {
    api_store_upsert: MERGED_STORE,
    api_reconcile: STORE_FINDINGS,
    delivery_retry_queue: RETRY_QUEUE,
    api_outages: API_OUTAGES,
    decision_csv_export: EXPORTED_DECISIONS,
    latest_decisions: LATEST_DECISIONS,
    decision_history: DECISION_HISTORY,
    decision_rollup: DECISION_ROLLUP,
    decision_episodes: DECISION_EPISODES,
    zone_status_board: ZONE_STATUS_BOARD,
    unattended_followup: UNATTENDED_FOLLOWUP,
    topic_decisions: TOPIC_DECISIONS,
    decision_payloads: ARCHIVE_PAYLOADS,
    decisions_backfill: ARCHIVE_DECISIONS,
    decisions_incremental_refresh: DECISION_CHANGES,
    duplicate_incident_groups: DUPLICATE_INCIDENT_GROUPS,
    outage_areas: OUTAGE_AREAS,
    incident_correlate: CORRELATED_SIGNALS,
    active_incidents: ACTIVE_INCIDENTS,
    incident_lifecycle: INCIDENT_LIFECYCLES,
    resolution_time_percentiles: RESOLUTION_TIME_PERCENTILES,
    open_incident_backlog: OPEN_INCIDENT_BACKLOG,
    incident_knock_on: INCIDENT_KNOCK_ON,
    late_reports: LATE_REPORTS,
    update_log_replay: UPDATE_LOG,
    watermark_delay_tradeoff: WATERMARK_DELAY_TRADEOFF,
    report_heatmap: REPORT_HEATMAP,
    report_hotspots: REPORT_HOTSPOTS,
    nearby_active_events: NEARBY_ACTIVE_EVENTS,
    topic_offset_gaps: OFFSET_GAPS,
    micro_batch_metrics: MICRO_BATCH_METRICS,
    zone_assign: ASSIGNED_ZONES,
    zone_mismatch_audit: ZONE_MISMATCHES,
    nearest_zone: NEAREST_ZONES,
    zone_name_repair: REPAIRED_NAMES,
    reporter_activity: REPORTER_ACTIVITY,
    reporter_trust: REPORTER_TRUST,
    report_decode: DECODED_REPORTS,
    report_archive_merge: MERGED_ARCHIVE,
    report_quality_profile: QUALITY_PROFILE,
    undecided_windows: UNDECIDED_WINDOWS,
    stale_decisions: STALE_DECISIONS,
    window_size_comparison: WINDOW_SIZE_COMPARISON,
    consensus_reporter_audit: CONSENSUS_REPORTER_AUDIT,
    time_to_consensus: TIME_TO_CONSENSUS,
    event_id_collisions: EVENT_ID_COLLISIONS,
    top_zones_daily: TOP_ZONES_DAILY,
    report_surges: REPORT_SURGES,
    zone_file_load: LOADED_ZONES,
    zone_file_check: FILE_VALIDATION_RESULTS,
    zones_upsert: MERGED_CATALOG,
    zone_overlaps: ZONE_OVERLAPS,
    delivery_ack_stream: ACKNOWLEDGED_DECISIONS,
    unattended_timeout_stream: UNATTENDED_ALERTS,
    decisions_stream: STREAMED_DECISIONS,
    api_events_stream: STREAMED_PAYLOADS,
    decisions_stream_restart: DECISIONS_ACROSS_RESTART,
    report_ingest_stream: INGEST_OUTCOMES,
    report_dedup_stream: UNIQUE_REPORTS,
    topic_resume_stream: RESUMED_POSITIONS,
    incident_registry_stream: INCIDENT_REGISTRY,
    report_sessions_stream: REPORT_SESSIONS,
    current_decisions_stream: CURRENT_DECISIONS,
    closed_windows_stream: CLOSED_WINDOWS,
    geo_decisions_stream: GEO_DECISIONS,
    sliding_consensus_stream: SLIDING_CONSENSUS,
    delivery_retry: RETRY_OUTCOMES,
    consumer_lag: CONSUMER_LAG,
    job_interruptions: JOB_INTERRUPTIONS,
    decision_latency: DECISION_LATENCY,
    watermark_culprits: WATERMARK_CULPRITS,
    message_key_drift: KEY_DRIFT,
    signals_to_api_stream: SIGNALLED_DECISIONS,
}

parametrize_jobs = pytest.mark.parametrize("job", JOB_SQL)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, JOB_SQL[job])


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_scale_config(
    spark, tangled_dir, as_if_huge, job
):
    assert run_sql(tangled_dir, JOB_SQL[job]).num_rows > 0
    result = job(spark, tangled_dir)
    plan = get_physical_plan(result)
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result, tangled_dir, JOB_SQL[job])


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, JOB_SQL[job])
