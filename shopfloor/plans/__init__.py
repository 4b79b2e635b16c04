"""Reports, lookups, maintenance and analysis jobs built from the operators.

``plans/sql`` holds, for many jobs, DuckDB SQL that states the same result
in plain relational form. The test suite runs it over the same tables and
compares; the Spark plans never use it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating what the job returns, over tables named as in the store."""
    folder = resources.files(__package__) / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
