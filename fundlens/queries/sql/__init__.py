"""Reference implementations of the queries in plain DuckDB SQL over the raw datasets.

The tests compare each query with the SQL file of the same name. These statements favour clarity
over performance and are not used by any job. A file may select from another file by name. Files
that start with a comment are either such shared subqueries or provide the ground truth for
evaluating estimates and models.
"""

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)")


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a single statement from the named file that depends only on the raw datasets."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(sql: str) -> str:
    """Prepend the SQL files that ``sql`` references, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(statement):
            if name not in dependencies and has_statement(name):
                collect_dependencies(_read_sql_file(name))
                dependencies[name] = _read_sql_file(name)

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
