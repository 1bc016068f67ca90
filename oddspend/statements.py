"""DuckDB reference queries that independently verify job results, using views named after the input tables."""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_JOB_SQL_PATHS = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return list(_JOB_SQL_PATHS)


def load_statement(job: str) -> str:
    """Load a job's SQL, replacing each `${name}` placeholder with the shared subquery of that name."""
    return _expand_subqueries(_JOB_SQL_PATHS[job])


def _expand_subqueries(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_expand_subqueries(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )
