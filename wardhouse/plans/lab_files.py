"""Append newly ingested lab files to silver, processing each file exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.models import gold, silver, terms
from wardhouse.models import tables as t
from wardhouse.operators.frames import union_labelled
from wardhouse.operators.joins import Salt, lookup
from wardhouse.plans import merge
from wardhouse.sources.csv_files import SOURCE_FILE
from wardhouse.sources.warehouse import Draft, Tables


@dataclass(frozen=True)
class LabAppend:
    """The `files` processed by one run and the `rows` it appended to silver."""

    files: DataFrame
    rows: DataFrame

    def summary(self, tables: Tables) -> DataFrame:
        """Return one row with this run's file and row counts, plus the total and abnormal row counts in silver."""
        parts = {
            "files_taken": self.files,
            "rows_added": self.rows.select(),
            "total_rows": tables[t.STG_LAB_RESULTS],
        }
        return union_labelled("part", parts).agg(
            *[F.count_if(F.col("part") == part).alias(part) for part in parts],
            F.count_if(terms.is_abnormal()).alias("abnormal_rows"),
        )


def append_lab_files(
    draft: Draft, lab_results: DataFrame, ranges: DataFrame
) -> LabAppend:
    """Append raw `lab_results` to silver, skipping files that a previous run has processed.

    Results have no reliable key, so deduplication is by source file. The processed file list is committed together
    with the rows. If the gold table exists, months with new results are recomputed.
    """
    if (
        t.PROCESSED_LAB_FILES not in draft
        and t.LAB_RESULTS in draft
        and t.STG_LAB_RESULTS in draft
    ):
        # A full build has already processed every file in bronze.
        draft.replace(
            t.PROCESSED_LAB_FILES, draft[t.LAB_RESULTS].select(SOURCE_FILE).distinct()
        )
    incoming_files = lab_results.select(SOURCE_FILE).distinct()
    unprocessed_files = incoming_files.join(
        draft.read_or_empty(t.PROCESSED_LAB_FILES, incoming_files),
        SOURCE_FILE,
        "left_anti",
    )
    new_files = draft.append(t.PROCESSED_LAB_FILES, unprocessed_files)
    new_results = lookup(
        lab_results, new_files, [SOURCE_FILE], "left_semi", salt=Salt()
    )
    appended_rows = draft.append(
        t.STG_LAB_RESULTS, silver.stg_lab_results(new_results, ranges)
    )
    if t.MONTHLY_LAB_RESULTS in draft:
        months = merge.collect_months(appended_rows, "collected_at")
        recomputed = gold.agg_lab_results_by_test(
            draft.read_months(t.STG_LAB_RESULTS, months)
        )
        draft.replace_months(t.MONTHLY_LAB_RESULTS, months, recomputed)
    return LabAppend(new_files, appended_rows)
