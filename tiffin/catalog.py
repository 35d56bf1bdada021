"""Catalog of built-in jobs: public functions that take a SparkSession and a directory of Parquet extracts."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tiffin import analytics, models, plans, streaming

Job = Callable[..., DataFrame]

PACKAGES = (plans, streaming, analytics, models)


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in module order."""
    modules = (
        import_module(module.name)
        for package in PACKAGES
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(name, function) and function.__module__ == module.__name__
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_location(job: Job) -> bool:
    """Return whether a job accepts a `location` for storing its tables or model."""
    return "location" in inspect.signature(job).parameters


def _is_job(name: str, candidate: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(candidate):
        return False
    return list(inspect.signature(candidate).parameters)[:2] == ["spark", "source_dir"]
