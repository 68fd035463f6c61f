"""Discover the library's jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tabulark import plans, streaming

Job = Callable[..., DataFrame]

_JOB_ARGUMENTS = ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions taking ``(spark, data_dir)``, skipping shared ``inputs`` modules."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith(".inputs")
    ]
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and _is_job(member)
        and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and inspect.getfullargspec(member).args == _JOB_ARGUMENTS
    )
