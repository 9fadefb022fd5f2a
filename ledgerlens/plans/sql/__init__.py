"""Independent SQL statements of the reports, one ``<report>.sql`` file each.

Each file states a report in DuckDB SQL over the raw tables (registered as
views under their table names). The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL statement of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def report_sql_files() -> dict[str, str]:
    """Every report that has a SQL statement, by name."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
