"""DuckDB reference queries over the dataset's tables. Tests compare job output against them.

``sql/<job>.sql`` holds a job's query. ``sql/rules`` holds shared views, such as the loader's
rules, which are prepended as CTEs to the queries that reference them.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_job_sql(job: str) -> str:
    """Load a job's reference query, including the shared views it depends on."""
    return with_shared_views((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the shared views that the query needs as CTEs, in dependency order."""
    view_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_DIR.glob("rules/*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in view_sql and name not in ctes:
                collect_dependencies(view_sql[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{view_sql[name]})"

    collect_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)"
