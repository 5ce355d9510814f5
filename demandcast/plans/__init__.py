"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Some jobs ship a DuckDB statement that states the same result over the
input tables (registered as views under their own names); the statement
sits beside the job as ``<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` that states a job's result."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that ship a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
