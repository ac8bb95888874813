"""Discovery of jobs that can be run by name.

A job is a function `(spark, data_dir, **parameters)` that returns a DataFrame. Jobs that write tables take a
`warehouse_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from skillpulse import models, plans, reports, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all job packages, keyed by name."""
    modules = [
        import_module(module.name)
        for package in (plans, reports, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return collect_jobs(*modules)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:1] == ["spark"]
    }
