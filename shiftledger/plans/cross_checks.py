"""DuckDB reference queries for cross-checking job output on small datasets.

Each file in ``sql/`` is named after its job and reads the input tables by name. The queries favour
clarity over scale. ``$name`` expands to the text of ``<name>.sql`` in ``sql/`` or ``sql/shared/``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_FRAGMENT_PATTERN = re.compile(r"\$(\w+)")


def list_checked_jobs() -> list[str]:
    """Return the names of the jobs that have an exact SQL reference query."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_cross_check_sql(job_name: str) -> str:
    """Load a job's reference query with its shared fragments expanded."""
    return expand_sql_fragments(f"${job_name}")


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its SQL fragment."""

    def load_fragment(match: re.Match) -> str:
        file = _SQL_DIR / f"{match[1]}.sql"
        if not file.is_file():
            file = _SQL_DIR / "shared" / file.name
        return expand_sql_fragments(file.read_text(encoding="utf-8").strip())

    return _FRAGMENT_PATTERN.sub(load_fragment, sql)
