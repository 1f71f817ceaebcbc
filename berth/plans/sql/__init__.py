"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` computes the job's result over the source tables
registered as views under their own names; tests compare the Spark job with
it.  Jobs whose result depends on fitting or on approximation have none.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
