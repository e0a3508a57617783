"""Independent DuckDB SQL reference queries that the tests compare job results against.

``<job>.sql`` selects a job's expected result from views named after the stored tables. A first line
``-- uses: a, b as c`` includes ``shared/a.sql`` as the CTE ``a`` and ``shared/b.sql`` as ``c``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_job_queries() -> dict[str, str]:
    """Return a self-contained query for every job that has one, keyed by job name."""
    scripts = sorted(
        (s for s in files(__name__).iterdir() if s.name.endswith(".sql")), key=str
    )
    return {
        script.name.removesuffix(".sql"): _prepend_ctes(script.read_text())
        for script in scripts
    }


def _prepend_ctes(query: str) -> str:
    ctes = _resolve_ctes(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"


def _resolve_ctes(query: str) -> dict[str, str]:
    """Return the CTEs that a query uses, directly or transitively, in dependency order."""
    first_line, ctes = query.partition("\n")[0], {}
    if first_line.startswith(_USES_DIRECTIVE):
        for tokens in map(
            str.split, first_line.removeprefix(_USES_DIRECTIVE).split(",")
        ):
            cte_sql = (files(__name__) / "shared" / f"{tokens[0]}.sql").read_text()
            ctes |= _resolve_ctes(cte_sql) | {tokens[-1]: cte_sql}
    return ctes
