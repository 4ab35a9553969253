"""Reference implementations of the queries in DuckDB SQL, used by the tests to validate the Spark results.

Each package keeps them in its `sql` directory, one file per result. They favor clarity and correctness over
performance. A file can reference bronze tables, or other SQL files by name.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build the SQL statement for the named query, including its transitive dependencies as CTEs."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    sql_files = {
        path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
