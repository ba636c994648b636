"""Catalog of the jobs by name, for the command line and for tests.

Every job is a function of (spark, raw_dir) returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payflow.plans import cleaning, exports, forecast, insights, models, monitoring, pipeline, quality, reports, sketches
from payflow.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "clean_client_accounts": cleaning.clean_client_accounts,
    "clean_payment_events": cleaning.clean_payment_events,
    "clean_retry_logs": cleaning.clean_retry_logs,
    "raw_ingest_validated": cleaning.raw_ingest_validated,
    "clean_layer_build": cleaning.clean_layer_build,
    "client_summary": reports.client_summary,
    "event_time_series": reports.event_time_series,
    "daily_series": reports.daily_series,
    "hourly_avg_delay": reports.hourly_avg_delay,
    "audit_null_timestamps": quality.audit_null_timestamps,
    "audit_missing_completion": quality.audit_missing_completion,
    "audit_duplicates": quality.audit_duplicates,
    "audit_fallbacks": quality.audit_fallbacks,
    "audit_rejects": quality.audit_rejects,
    "profile_tables": quality.profile_tables,
    "orphan_retries": quality.orphan_retries,
    "orphan_events": quality.orphan_events,
    "retry_sequence_gaps": quality.retry_sequence_gaps,
    "negative_delay_events": quality.negative_delay_events,
    "duplicates_by_client": quality.duplicates_by_client,
    "late_arrival_profile": quality.late_arrival_profile,
    "quarantine_rejected_rows": quality.quarantine_rejected_rows,
    "validate_reports": quality.validate_reports,
    "resolve_duplicates": quality.resolve_duplicates,
    "status_transitions": quality.status_transitions,
    "impute_completed_at": quality.impute_completed_at,
    "headline_kpis": insights.headline_kpis,
    "sector_performance": insights.sector_performance,
    "tier_performance": insights.tier_performance,
    "retry_effectiveness": insights.retry_effectiveness,
    "retry_time_distribution": insights.retry_time_distribution,
    "retry_success_correlation": insights.retry_success_correlation,
    "multi_attempt_events": insights.multi_attempt_events,
    "recovery_rate": insights.recovery_rate,
    "retry_latency": insights.retry_latency,
    "attempt_funnel": insights.attempt_funnel,
    "error_code_breakdown": insights.error_code_breakdown,
    "duplicate_payment_risk": insights.duplicate_payment_risk,
    "hour_type_profile": insights.hour_type_profile,
    "hour_of_week_heatmap": insights.hour_of_week_heatmap,
    "peak_hours": insights.peak_hours,
    "corridor_volume": insights.corridor_volume,
    "currency_volume": insights.currency_volume,
    "status_mix_by_type": insights.status_mix_by_type,
    "completion_delay_by_type": insights.completion_delay_by_type,
    "cumulative_daily_volume": insights.cumulative_daily_volume,
    "weekly_growth": insights.weekly_growth,
    "failure_spikes": insights.failure_spikes,
    "cross_border_share": insights.cross_border_share,
    "client_daily_activity": insights.client_daily_activity,
    "daily_top_clients": insights.daily_top_clients,
    "rolling_client_fail_rate": insights.rolling_client_fail_rate,
    "client_first_last_activity": insights.client_first_last_activity,
    "dormant_clients": insights.dormant_clients,
    "client_cohorts": insights.client_cohorts,
    "top_clients_by_sector": insights.top_clients_by_sector,
    "client_volume_pareto": insights.client_volume_pareto,
    "client_sessions": insights.client_sessions,
    "stale_open_events": insights.stale_open_events,
    "anomalous_clients": insights.anomalous_clients,
    "robust_anomalous_clients": insights.robust_anomalous_clients,
    "failure_rate_shrinkage": insights.failure_rate_shrinkage,
    "amount_outliers_by_client": insights.amount_outliers_by_client,
    "approx_distinct_clients_by_hour": sketches.approx_distinct_clients_by_hour,
    "approx_amount_quantiles_by_client": sketches.approx_amount_quantiles_by_client,
    "approx_delay_percentiles_by_type": sketches.approx_delay_percentiles_by_type,
    "heavy_hitter_clients": sketches.heavy_hitter_clients,
    "stratified_event_sample": sketches.stratified_event_sample,
    "failure_hotspots": monitoring.failure_hotspots,
    "report_restatements": monitoring.report_restatements,
    "suspected_double_payments": monitoring.suspected_double_payments,
    "client_peer_benchmark": monitoring.client_peer_benchmark,
    "retry_attempt_latency": monitoring.retry_attempt_latency,
    "client_status_drift": monitoring.client_status_drift,
    "client_currency_exposure": monitoring.client_currency_exposure,
    "error_code_by_corridor": monitoring.error_code_by_corridor,
    "payment_facts": exports.payment_facts,
    "payout_funding_need": exports.payout_funding_need,
    "clean_events_change_feed": exports.clean_events_change_feed,
    "id_repair_impact": exports.id_repair_impact,
    "materialize_report": pipeline.materialize_report,
    "materialize_all_reports": pipeline.materialize_all_reports,
    "sql_over_clean_tables": pipeline.sql_over_clean_tables,
    "event_date_partitions": pipeline.event_date_partitions,
    "incremental_events_merge": pipeline.incremental_events_merge,
    "incremental_retries_merge": pipeline.incremental_retries_merge,
    "failure_risk_model": models.failure_risk_model,
    "retry_success_model": models.retry_success_model,
    "client_segments": models.client_segments,
    "hourly_volume_forecast": forecast.hourly_volume_forecast,
    "streaming_clean_events": streaming.streaming_clean_events,
    "streaming_event_time_series": streaming.streaming_event_time_series,
    "streaming_client_summary": streaming.streaming_client_summary,
    "streaming_retry_enrichment": streaming.streaming_retry_enrichment,
    "streaming_failure_alerts": streaming.streaming_failure_alerts,
    "streaming_client_sessions": streaming.streaming_client_sessions,
    "streaming_late_rows": streaming.streaming_late_rows,
}
