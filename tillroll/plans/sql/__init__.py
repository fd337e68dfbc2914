"""Reference SQL of the jobs, one ``<job>.sql`` file per job.

Each file states in plain SQL what its job returns, over the raw input
tables registered as views under their own names (store_detail,
item_detail, fact_sales, fact_inventory) with the job's default run
parameters. The test suite runs them with DuckDB and compares the results
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> its reference SQL."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
