"""Plain-SQL statements of what the roll jobs compute (DuckDB dialect).

``sql/roll_build.sql`` states the whole build as common table expressions;
each ``sql/<job>.sql`` is one job's final SELECT over them. They serve as an
independent check of the Spark jobs over the same landed tables, registered
as views under their table names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
BUILD_FILE = "roll_build.sql"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def job_names() -> list[str]:
    """Jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != BUILD_FILE)


def job_sql(job: str) -> str:
    """The complete statement of one job: the build's CTEs, then its SELECT."""
    build = "\n".join(line for line in _read(BUILD_FILE).splitlines() if not line.startswith("--"))
    return f"WITH {build}\n{_read(f'{job}.sql')}"
