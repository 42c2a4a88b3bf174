"""Reference definitions of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` are not designed to scale. The tests compare each query with its reference SQL.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML-based queries have none."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    """Add the statement ``name`` to ``statements`` after recursively adding its ``-- uses:`` dependencies."""
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, sql)


def build_definition_sql(name: str) -> str:
    """Build a runnable query for the statement ``name``, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
