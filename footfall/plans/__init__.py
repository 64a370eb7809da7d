"""Jobs, grouped by subject area.

Each job with an exact result has a ``<job>.sql`` file next to its code: a simple reference query
in DuckDB's dialect, written without regard for scale. Tests compare the job's output against it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_report_sql(report: Callable[..., object]) -> str | None:
    """Return a report's reference SQL, or ``None`` for approximate results and trained models."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
