"""Run a SQL script against the warehouse and export each statement's result."""

import logging
import re
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.frames import create_local_df, union_all
from wardhouse.operators.sequences import Ordering, with_running_aggregates
from wardhouse.sources.exports import export_csv
from wardhouse.sources.files import Folder
from wardhouse.sources.scratch import materialize
from wardhouse.sources.views import register_views
from wardhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*`"""
)
_STATEMENT = re.compile(f"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_PIECE_BITS = 22


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside comments and quotes, skipping empty statements."""
    return [
        text.strip()
        for text in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]


@dataclass(frozen=True)
class Result:
    """A statement's column `names` and materialized `rows`, each with string `values` and a `place` sort key."""

    names: list[str]
    rows: DataFrame

    @classmethod
    def store(cls, df: DataFrame) -> "Result":
        """Materialize a query result once, recording its row order."""
        renamed_df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
        values = F.array(
            *[F.col(name).cast("string") for name in renamed_df.columns]
        ).alias("values")
        return cls(
            df.columns,
            materialize(
                renamed_df.select(
                    F.monotonically_increasing_id().alias("place"), values
                )
            ),
        )

    def table(self) -> DataFrame:
        """Return the rows in their original order, with their original column names."""
        return self.rows.orderBy("place").select(
            *[F.col("values")[i].alias(name) for i, name in enumerate(self.names)]
        )

    def cells(self) -> DataFrame:
        """Unpivot the result to one row per cell: `row_no` (1-based), `column_name` and `value`."""
        ordering = Ordering([], "place", F.shiftright("place", _PIECE_BITS))
        numbered_df = with_running_aggregates(
            self.rows.withColumn("one", F.lit(1)), ordering, before=(F.sum, "one")
        )
        cells = F.arrays_zip(
            F.lit(self.names).alias("column_name"), F.col("values").alias("value")
        )
        return numbered_df.select(
            (F.zeroifnull("before") + 1).alias("row_no"), F.inline(cells)
        )


@dataclass
class ScriptRun:
    """The `results` keyed by statement number, and the number of the `failed` statement, if any."""

    spark: SparkSession
    results: dict[int, Result] = field(default_factory=dict)
    failed: int | None = None

    def cells(self) -> DataFrame:
        """Union the cells of all results, tagging each with its `statement_no`."""
        empty_df = create_local_df(
            self.spark,
            [],
            "statement_no int, row_no long, column_name string, value string",
        )
        cell_dfs = [
            result.cells().withColumn("statement_no", F.lit(number))
            for number, result in self.results.items()
        ]
        return union_all([empty_df, *cell_dfs])


def run_script(warehouse: Warehouse, script_file: str, output_folder: str) -> ScriptRun:
    """Run a SQL file's statements in order, stopping at the first failure. Tables are named like `silver.stg_patients`.

    The result of statement N (1-based) is exported as CSV to `<output_folder>/statement_<N>`.
    """
    spark = warehouse.spark
    run = ScriptRun(warehouse.spark)
    if not (script := Folder(spark, script_file)).exists():
        raise FileNotFoundError(f"there is no file {script_file}")
    register_views(warehouse)
    for number, statement in enumerate(
        split_statements(script.read_text().removeprefix("\ufeff")), start=1
    ):
        try:
            if (df := spark.sql(statement)).columns:
                run.results[number] = Result.store(df)
                export_csv(
                    run.results[number].table(), f"{output_folder}/statement_{number}"
                )
        except (PySparkException, Py4JJavaError) as error:
            log.error(
                "Statement %d failed: %s", number, str(error).strip().partition("\n")[0]
            )
            run.failed = number
            break
    return run
