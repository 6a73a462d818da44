"""The catalogue of jobs: functions of a session and an input folder that return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("vouchguard.plans", "vouchguard.streaming", "vouchguard.learning")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
