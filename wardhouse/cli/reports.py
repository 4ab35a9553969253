"""Registry of the reports that can be run on a built warehouse, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardhouse.identity import linkage, matching
from wardhouse.learning import demand, durations, lab_risk, no_shows, segments
from wardhouse.models import history
from wardhouse.models import tables as t
from wardhouse.quality import audits, monitoring, violations
from wardhouse.reports import engagement, labs, revenue, scheduling, standing
from wardhouse.sources.warehouse import Tables

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "headlines": standing.headlines,
    "provider_no_show_rate": standing.provider_no_show_rate,
    "revenue_growth": standing.revenue_growth,
    "top_patients_by_state": standing.top_patients_by_state,
    "abnormal_by_test_and_age": standing.abnormal_by_test_and_age,
    "abnormal_by_test": standing.abnormal_by_test,
    "age_group_summary": standing.age_group_summary,
    "monthly_trend": standing.monthly_trend,
    "monthly_preview": standing.monthly_preview,
    "no_show_by_type_and_time": scheduling.no_show_by_type_and_time,
    "kpi_cube": scheduling.kpi_cube,
    "provider_monthly_scorecard": scheduling.provider_monthly_scorecard,
    "no_show_recovery": scheduling.no_show_recovery,
    "provider_double_bookings": scheduling.provider_double_bookings,
    "chart_review_sample": scheduling.chart_review_sample,
    "signup_cohort_retention": engagement.signup_cohort_retention,
    "signup_funnel": engagement.signup_funnel,
    "rolling_active_patients": engagement.rolling_active_patients,
    "care_episodes": engagement.care_episodes,
    "approx_active_patients": lambda tables: engagement.estimate_active_patients(
        engagement.activity_sketches(tables)
    ),
    "revenue_deciles": revenue.revenue_deciles,
    "revenue_by_state_at_visit": revenue.revenue_by_state_at_visit,
    "monthly_restatement": revenue.monthly_restatement,
    "patient_health_summary": labs.patient_health_summary,
    "abnormal_lab_follow_up": labs.abnormal_lab_follow_up,
    "latest_lab_before_visit": labs.latest_lab_before_visit,
    "lab_value_changes": labs.lab_value_changes,
    "lab_value_percentiles": labs.lab_value_percentiles,
    "approx_lab_quantiles": labs.monthly_lab_quantiles,
    "lab_empirical_ranges": labs.lab_empirical_ranges,
    "patient_history": lambda tables: history.patient_history(tables[t.PATIENTS]),
    "appointment_change_feed": lambda tables: history.appointment_changes(
        tables[t.APPOINTMENTS]
    ),
    "check_unique": violations.repeated_keys,
    "check_not_null": violations.missing_values,
    "check_accepted_values": violations.unaccepted_values,
    "check_relationship": violations.unknown_patients,
    "check_non_negative": violations.negative_amounts,
    "check_between": violations.impossible_percentages,
    "cleaning_audit": audits.cleaning_audit,
    "time_parse_audit": audits.time_parse_audit,
    "number_parse_audit": audits.number_parse_audit,
    "category_mapping_audit": audits.category_mapping_audit,
    "lab_range_coverage": audits.lab_range_coverage,
    "layer_reconciliation": audits.layer_reconciliation,
    "column_profile": monitoring.column_profile,
    "load_lateness": monitoring.load_lateness,
    "load_volume_anomalies": monitoring.load_volume_anomalies,
    "approx_heavy_keys": monitoring.heavy_keys,
    "duplicate_patient_candidates": matching.duplicate_patient_candidates,
    "patient_identity_clusters": matching.patient_identity_clusters,
    "patient_record_linkage": linkage.patient_record_linkage,
    "no_show_prediction": no_shows.predict_no_shows,
    "abnormal_lab_risk": lab_risk.predict_abnormal_results,
    "duration_imputation": durations.impute_durations,
    "demand_forecast": demand.forecast_demand,
    "patient_segments": segments.segment_patients,
}
