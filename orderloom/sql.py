"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain SQL statement of their result over the raw extracts
(registered as views under their table names).  The tests run it in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL for ``job``, from ``orderloom/jobs/<job>.sql``."""
    return resources.files("orderloom.jobs").joinpath(f"{job}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("orderloom.jobs").iterdir() if p.name.endswith(".sql"))
