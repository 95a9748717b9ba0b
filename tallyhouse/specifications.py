"""Reference SQL queries that specify each job's expected output.

A job's ``.sql`` file is named after the job and stored next to its code. The query targets DuckDB,
reads views named ``bank_<table>``, and favors clarity over scalability. Tests compare each job's
output with the result of its query.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = _PACKAGE / "plans" / "shared_views.sql"


def find_specification_files() -> dict[str, Path]:
    """Return the SQL file of each job that has one, keyed by job name."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE.rglob("*.sql"))
        if path != _SHARED_VIEWS
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to ``statement`` to form a self-contained query."""
    return f"{_SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_specification(job_name: str) -> str:
    """Return the reference SQL query for ``job_name``."""
    return with_shared_views(
        find_specification_files()[job_name].read_text(encoding="utf-8")
    )
