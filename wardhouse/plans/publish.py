"""Write-audit-publish build: quarantine invalid rows, validate the staged tables and publish them atomically."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.models import tables as t
from wardhouse.models.catalog import MODELS, ClinicTables
from wardhouse.models.silver import clean_appointments
from wardhouse.operators.frames import create_local_df
from wardhouse.operators.joins import Salt, flag_has_parent
from wardhouse.plans.build import MODELS_BEHIND_BRONZE, row_counts
from wardhouse.quality.checks import check_unique
from wardhouse.quality.rules import CLINIC_RULES, QualityReport, Rule, evaluate_rules
from wardhouse.session import run_for_each
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Table, Tables, Warehouse

log = logging.getLogger(__name__)


def quarantine_table(model: Table) -> Table:
    """Return the audit table that stores a silver model's quarantined rows and their `reasons`."""
    return Table("audit", f"quarantined_{model.name}")


@dataclass(frozen=True)
class Publication:
    """The `candidate` tables, their quarantine tables, and the quality report that determined whether to publish."""

    candidate: Draft
    quality: QualityReport

    def summary(self) -> DataFrame:
        """Return each model's candidate row count, quarantined row count and publication status."""
        tables = [
            table
            for table in (*MODELS, *map(quarantine_table, MODELS))
            if table in self.candidate
        ]
        counts = row_counts({table: self.candidate[table] for table in tables})
        rows = [
            (m.name, counts[m], counts.get(quarantine_table(m), 0), self.quality.passed)
            for m in MODELS
        ]
        schema = (
            "table_name string, row_count long, quarantined long, published boolean"
        )
        return create_local_df(self.candidate.spark, rows, schema)


def _quarantine_reasons(
    required_columns: Sequence[str], violations: Mapping[str, Column] | None = None
) -> Column:
    conditions = {
        f"missing_{column}": F.isnull(column) for column in required_columns
    } | dict(violations or {})
    return F.concat_ws(
        ",", *[F.when(condition, reason) for reason, condition in conditions.items()]
    ).alias("reasons")


def _with_quarantine_reasons(silver: Tables) -> dict[Table, DataFrame]:
    """Add a column of comma-separated quarantine `reasons` to each silver model. It is empty for valid rows."""
    patients, appointments, results = (
        silver[m] for m in (t.STG_PATIENTS, t.STG_APPOINTMENTS, t.STG_LAB_RESULTS)
    )
    flagged_patients = materialize(
        patients.select("*", _quarantine_reasons(["patient_id", "date_of_birth"]))
    )
    # Materialize both id lists so Spark knows they are small and can join them without shuffling the large tables.
    quarantined_ids = materialize(
        flagged_patients.filter(F.col("reasons") != "").select("patient_id")
    )
    duplicate_ids = materialize(check_unique(results, "result_id").select("result_id"))
    salt = Salt("appointment_id", keys_like=clean_appointments(silver[t.APPOINTMENTS]))
    return {
        t.STG_PATIENTS: flagged_patients,
        t.STG_APPOINTMENTS: flag_has_parent(
            appointments, quarantined_ids, "patient_id", "_hit", salt
        ).select(
            *appointments.columns,
            _quarantine_reasons(
                ["appointment_id", "status", "scheduled_at"],
                {"quarantined_patient": F.col("_hit")},
            ),
        ),
        t.STG_LAB_RESULTS: flag_has_parent(
            results, duplicate_ids, "result_id", "_hit", Salt()
        ).select(
            *results.columns,
            _quarantine_reasons(["result_id"], {"repeated_result_id": F.col("_hit")}),
        ),
    }


def quarantine_and_publish(
    bronze: Tables,
    warehouse: Warehouse,
    as_of: date,
    rules: Sequence[Rule] = CLINIC_RULES,
) -> Publication:
    """Build all six models with invalid rows quarantined, and publish them atomically if every rule passes.

    Otherwise readers still see the previous tables. Quarantine tables are always published to help diagnose the run.
    """
    spark = warehouse.spark
    clinic = ClinicTables(bronze.__getitem__, as_of)
    flagged_models = _with_quarantine_reasons(clinic)
    quarantine_draft = warehouse.draft()

    def quarantine_invalid_rows(model: Table) -> None:
        df = (
            flagged_models[model]
            if model == t.STG_PATIENTS
            else materialize(flagged_models[model])
        )
        quarantine_draft.replace(
            quarantine_table(model), df.filter(F.col("reasons") != "")
        )
        clinic[model] = df.filter(F.col("reasons") == "").drop("reasons")

    run_for_each(spark, quarantine_invalid_rows, flagged_models)
    warehouse.publish(quarantine_draft)

    candidate = warehouse.draft()
    clinic.write_all(candidate)
    quality = evaluate_rules(clinic, rules)
    if quality.passed:
        candidate.marks.pop(MODELS_BEHIND_BRONZE, None)
        warehouse.publish(candidate)
    else:
        log.error(
            "Nothing was published because of %s",
            ", ".join(rule.name for rule in quality.broken),
        )
    return Publication(candidate, quality)
