"""Reference implementations of each job in plain SQL for DuckDB.

The statements favor clarity over speed, and the tests compare the Spark jobs' output against them.
Each lives in the ``sql`` folder of its job's package and expects the extracts to be registered as
views of the same name. A ``-- uses:`` line lists the other statements it depends on.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("ringworthy.plans", "ringworthy.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        if (file := files(package) / "sql" / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"no statement is named {name}")


def resolve_dependencies(sql: str) -> str:
    """Return runnable SQL with all transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                collect_dependencies(_read_sql(name))
                dependencies.setdefault(name, _read_sql(name))

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def load_statement(name: str) -> str:
    """Load the SQL for job ``name`` under default settings, with its dependencies resolved."""
    return resolve_dependencies(_read_sql(name))
