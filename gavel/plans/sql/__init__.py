"""SQL statements of the reports, for checking the Spark plans against another engine.

Each `<name>.sql` file states, over tables registered under their own names,
what the report of the same name returns with its default parameters.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL statement of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


REPORT_SQL: dict[str, str] = {
    entry.name[: -len(".sql")]: entry.read_text()
    for entry in resources.files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
