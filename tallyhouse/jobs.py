"""Job discovery. A job is a public function whose first parameters are spark and data_dir."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import models, plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name. Imported jobs are excluded."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(name, member) and member.__module__ == module.__name__
    }


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
