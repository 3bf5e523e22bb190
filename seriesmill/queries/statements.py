"""DuckDB reference SQL for the queries, written against views named after the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load each query's executable SQL, keyed by query name."""
    sql_files = {
        path.name.removesuffix(".sql"): path
        for path in _SQL_DIR.iterdir()
        if path.is_file()
    }
    return {
        name: prepend_shared_ctes(sql_files[name].read_text(encoding="utf-8"))
        for name in sorted(sql_files)
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the ``sql/shared`` CTEs named in the statement's ``-- uses:`` line and their transitive dependencies."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    ctes = {}
    for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
        cte_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
