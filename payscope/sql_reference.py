"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<name>.sql`` file beside the code of report ``name`` is a plain SELECT
over the raw tables registered as views under their own names; the shared
load rules and enrichment live in ``plans/sql/loaded_tables.sql`` and are
prepended as common table expressions. Tests run both sides and compare.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("payscope.plans.sql", "payscope.operators.sql", "payscope.streaming.sql")
PRELUDE = ("payscope.plans.sql", "loaded_tables.sql")


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    names = []
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name != PRELUDE[1]:
                names.append(entry.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete reference query for ``name``, shared expressions included."""
    for package in SQL_PACKAGES:
        entry = resources.files(package).joinpath(f"{name}.sql")
        if entry.is_file():
            body = _strip_comments(entry.read_text()).strip()
            prelude = _strip_comments(_read(*PRELUDE)).strip()
            return f"WITH {prelude}\n{body}"
    raise KeyError(name)
