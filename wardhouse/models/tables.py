"""Warehouse table definitions and the source columns required by the models."""

from wardhouse.sources.warehouse import Table

PATIENTS = Table("bronze", "patients")
APPOINTMENTS = Table("bronze", "appointments")
LAB_RESULTS = Table("bronze", "lab_results")
LAB_RANGES = Table("bronze", "lab_reference_ranges")
REVISED_RANGES = Table("bronze", "revised_ranges")
INBOX_LINES = Table("bronze", "inbox_lines")
INBOX_APPOINTMENTS = Table("bronze", "inbox_appointments")

STG_PATIENTS = Table("silver", "stg_patients")
STG_APPOINTMENTS = Table("silver", "stg_appointments")
STG_LAB_RESULTS = Table("silver", "stg_lab_results", month_column="collected_at")
PATIENT_HISTORY = Table("silver", "patient_history")

DIM_PATIENTS = Table("gold", "dim_patients")
MONTHLY_APPOINTMENTS = Table("gold", "agg_monthly_appointments", month_column="month")
MONTHLY_LAB_RESULTS = Table("gold", "agg_lab_results_by_test", month_column="month")

# Additional state tables for incremental loads.
HELD_APPOINTMENTS = Table("audit", "held_appointments")
MONTHLY_PATIENTS = Table("audit", "monthly_patients")
PROCESSED_LAB_FILES = Table("audit", "lab_files_taken")

# The bronze tables that grow with every nightly load.
LOADED_NIGHTLY = (PATIENTS, APPOINTMENTS, LAB_RESULTS)

SOURCE_COLUMNS = {
    PATIENTS: (
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "state",
        "email",
        "signup_at",
    ),
    APPOINTMENTS: (
        "appointment_id",
        "patient_id",
        "provider_name",
        "appointment_type",
        "scheduled_at",
        "status",
        "duration_minutes",
        "price_usd",
    ),
    LAB_RESULTS: (
        "result_id",
        "patient_id",
        "test_name",
        "result_value",
        "unit",
        "collected_at",
    ),
    LAB_RANGES: ("test_name", "normal_low", "normal_high"),
}

# The business key used to look up a row in each table.
ROW_KEYS = {
    PATIENTS: "patient_id",
    APPOINTMENTS: "appointment_id",
    LAB_RESULTS: "result_id",
    STG_PATIENTS: "patient_id",
    STG_APPOINTMENTS: "appointment_id",
    STG_LAB_RESULTS: "result_id",
    DIM_PATIENTS: "patient_id",
    MONTHLY_APPOINTMENTS: "month",
}
