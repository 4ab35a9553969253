"""Full warehouse build: load CSV files into validated bronze, silver and gold tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.models.catalog import BUILD_STEPS, MODELS, ClinicTables
from wardhouse.models.tables import SOURCE_COLUMNS
from wardhouse.operators.frames import count_rows, create_local_df
from wardhouse.plans.ingest import find_entities, load_entities
from wardhouse.quality.rules import CLINIC_RULES, Rule, evaluate_rules, rule_status
from wardhouse.session import run_for_each
from wardhouse.sources.files import escape_glob
from wardhouse.sources.warehouse import Table, Tables, Warehouse

log = logging.getLogger(__name__)

# Marks the models as stale from the start of a build until all of them have been rebuilt from the new bronze data.
MODELS_BEHIND_BRONZE = "models_behind_bronze"


def row_counts(tables: Tables) -> dict[Table, int]:
    """Count the rows of each table in a single query."""
    if not tables:
        return {}
    counts = dict(
        count_rows("table", {str(table): df for table, df in tables.items()}).collect()
    )
    return {table: counts[str(table)] for table in tables}


def table_row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the row count of each table, ordered by layer and name."""
    counts = row_counts(tables)
    rows = [
        (table.layer, table.name, counts[table])
        for table in sorted(counts, key=Table.listing_order)
    ]
    return create_local_df(
        spark, rows, "layer string, table_name string, row_count long"
    )


@dataclass
class BuildReport:
    """The results of a build.

    `stored` holds the tables written or reused from an interrupted run; the latter are also listed in `reused`.
    `failed` holds tables that failed to load or validate, and `failures` the failure count of each evaluated rule.
    """

    spark: SparkSession
    stored: dict[Table, DataFrame] = field(default_factory=dict)
    reused: set[Table] = field(default_factory=set)
    failed: set[Table] = field(default_factory=set)
    failures: dict[Rule, int] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether everything loaded, every model was built and every rule passed."""
        return not self.failed and all(model in self.stored for model in MODELS)

    def status(self, table: Table) -> str:
        """Return the table's build status: `ok`, `failed` or `skipped`."""
        if table in self.failed:
            return "failed"
        return "ok" if table in self.stored else "skipped"

    def can_be_read(self, table: Table) -> bool:
        """Return whether downstream models can use the table: its status is `ok` and it has the required columns."""
        if self.status(table) != "ok":
            return False
        return set(SOURCE_COLUMNS.get(table, ())) <= set(self.stored[table].columns)

    def table_summary(self) -> DataFrame:
        """Return the status and row count of each entity and model, ordered by layer and name."""
        counts = row_counts(self.stored)
        tables = sorted({*self.stored, *self.failed, *MODELS}, key=Table.listing_order)
        rows = [
            (table.layer, table.name, self.status(table), counts.get(table))
            for table in tables
        ]
        return create_local_df(
            self.spark,
            rows,
            "layer string, table_name string, status string, row_count long",
        )

    def node_summary(self, rules: Sequence[Rule] = CLINIC_RULES) -> DataFrame:
        """Return each model's row count and each rule's failure count, including skipped models and rules."""
        counts = row_counts(
            {model: self.stored[model] for model in MODELS if model in self.stored}
        )
        model_rows = [
            (m.name, "model", "built" if m in counts else "skipped", counts.get(m))
            for m in MODELS
        ]
        rule_rows = [
            (r.name, "rule", rule_status(self.failures.get(r)), self.failures.get(r))
            for r in rules
        ]
        return create_local_df(
            self.spark,
            model_rows + rule_rows,
            "node string, kind string, status string, row_count long",
        )


def _build_remaining_models(
    report: BuildReport,
    warehouse: Warehouse,
    as_of: date,
    rules: Sequence[Rule],
    fingerprint: str | None = None,
) -> BuildReport:
    clinic_tables = ClinicTables(report.stored.__getitem__, as_of)

    def build_model(model: Table) -> None:
        draft = warehouse.draft()
        if (
            fingerprint
            and draft.stamp(model) == fingerprint
            and report.reused.issuperset(MODELS[model].inputs)
        ):
            clinic_tables[model] = draft[model]
            report.reused.add(model)
        else:
            clinic_tables.write(draft, model, fingerprint)
            warehouse.publish(draft)
        report.stored[model] = clinic_tables[model]

    for step in BUILD_STEPS:
        run_for_each(
            warehouse.spark,
            build_model,
            [m for m in step if all(map(report.can_be_read, MODELS[m].inputs))],
        )
        ready_rules = [
            rule
            for rule in rules
            if rule not in report.failures and report.stored.keys() >= set(rule.guarded)
        ]
        quality_report = evaluate_rules(report.stored, ready_rules)
        report.failures |= quality_report.failures
        for rule in quality_report.broken:
            log.error(
                "Rule %s has %d failures", rule.name, quality_report.failures[rule]
            )
            report.failed.update(rule.guarded)
    if report.stored.keys() >= MODELS.keys():
        with warehouse.change() as draft:
            draft.marks.pop(MODELS_BEHIND_BRONZE, None)
    if not report.succeeded:
        log.error(
            "The build failed: %s",
            ", ".join(f"{model.name} {report.status(model)}" for model in MODELS),
        )
    return report


def build_models(
    bronze: Tables,
    warehouse: Warehouse,
    as_of: date,
    rules: Sequence[Rule] = CLINIC_RULES,
) -> BuildReport:
    """Build silver and gold from the given bronze tables, validating each table after it is written.

    A model that fails a rule is kept for inspection. Its downstream models are skipped and keep their previous
    data, while unrelated models are still built.
    """
    return _build_remaining_models(
        BuildReport(warehouse.spark, dict(bronze)), warehouse, as_of, rules
    )


def _fingerprint(spark: SparkSession, raw_dir: str, as_of: date) -> str:
    """Return a fingerprint that changes with the as-of date and whenever a file is added, removed or modified."""
    files = spark.read.load(
        escape_glob(raw_dir), format="binaryFile", recursiveFileLookup=True
    )
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{as_of}/{digest}"


def build_warehouse(
    raw_dir: str,
    warehouse: Warehouse,
    as_of: date,
    *,
    resume: bool = False,
    rules: Sequence[Rule] = CLINIC_RULES,
) -> BuildReport:
    """Load a directory of CSV exports into bronze, then build and validate silver and gold as in `build_models`.

    Every table is overwritten. With `resume`, tables that a previous run completed from the same files and as-of
    date are reused instead, but still validated.
    """
    entities = find_entities(warehouse.spark, raw_dir)
    fingerprint = _fingerprint(warehouse.spark, raw_dir, as_of)
    snapshot = warehouse.snapshot()
    with warehouse.change() as draft:
        draft.marks[MODELS_BEHIND_BRONZE] = 1
    reused = {
        table: snapshot[table]
        for table in entities
        if resume and snapshot.stamp(table) == fingerprint
    }
    load_result = load_entities(
        {table: path for table, path in entities.items() if table not in reused},
        warehouse,
        fingerprint,
    )
    report = BuildReport(
        warehouse.spark,
        stored=reused | load_result.loaded,
        reused=set(reused),
        failed=set(load_result.failed),
    )
    return _build_remaining_models(report, warehouse, as_of, rules, fingerprint)
