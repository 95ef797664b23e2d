"""Job discovery, and loading of the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("viewtally.plans", "viewtally.streaming", "viewtally.models")


def all_jobs() -> dict[str, Job]:
    """Return the job packages' public functions that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(jobs_in(module_info.name))
    return jobs


def jobs_in(module_name: str) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    members = vars(importlib.import_module(module_name))
    return {name: job for name, job in members.items() if _is_job(job, module_name)}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB query that reproduces the job's result with default arguments.

    The query is written for clarity, not for scale, and lives in the ``sql`` directory next to the
    job. Returns ``None`` for jobs without one, such as approximate and machine learning jobs.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return with_input_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_input_ctes(query: str) -> str:
    """Prepend the CTEs for the cleaned inputs, such as ``views``, to a DuckDB query."""
    ctes = (resources.files("viewtally.sources") / "inputs.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
