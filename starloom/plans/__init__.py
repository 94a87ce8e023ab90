"""Built-in jobs that run on a data folder. Each takes (spark, data_dir) and returns a DataFrame.

Jobs treat the data folder as read-only and write any output to a new directory under spark.checkpoint.dir.
If a job's result can be expressed in SQL, its DuckDB reference query is in `sql/<module>/<job>.sql`.
Reference queries omit the surrogate keys of appended fact rows, which are unique but vary between runs. If a
result also includes existing rows, their keys are given in `kept_factkey`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "staging",
    "loads",
    "feeds",
    "history",
    "facts",
    "reports",
    "models",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by `<area>.<function>`."""
    jobs = {}
    for area in AREAS:
        module = import_module(f"{__name__}.{area}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[f"{area}.{name}"] = member
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    sql_file = (
        resources.files(__name__)
        / "sql"
        / job.__module__.rpartition(".")[2]
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
