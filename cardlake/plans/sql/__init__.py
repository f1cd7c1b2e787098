"""Reference SQL for the ready-made jobs of ``cardlake.plans.queries``.

Each ``<name>.sql`` states, in plain SQL over the raw tables registered as views under
their own names, what the job of the same name returns with its default parameters.
The test-suite runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
