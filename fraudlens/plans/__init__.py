"""The analyses of the investigation, each a function from the warehouse to a DataFrame.

Most analyses have a DuckDB statement of the same result beside them (`<name>.sql`),
written independently as plain row-level SQL and used to test the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The DuckDB check query of an analysis, over tables registered under their names."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
