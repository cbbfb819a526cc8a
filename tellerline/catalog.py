"""Catalog of jobs and, where available, their equivalent reference SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tellerline import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB reference queries, keyed by job name.

    Each query assumes the job's default settings and reads views named after the tables.
    """
    package_dirs = (Path(package.__file__).parent for package in (plans, streaming))
    sql_paths = sorted(
        path for directory in package_dirs for path in directory.rglob("*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
