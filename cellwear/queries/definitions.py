"""Reference implementations of the queries in DuckDB SQL.

They favour readability over scalability, and the tests validate the Spark jobs against them. A file in ``sql``
can declare dependencies on other files with a ``-- uses: first, second`` line.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the source tables, with its dependencies as CTEs."""
    definitions = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text()
    definitions = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            definitions |= _resolve_dependencies(dependency)
    return definitions | {name: sql}
