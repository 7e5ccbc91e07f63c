"""Discover the library's jobs and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("streaming", "plans", "models")


def find_jobs(*packages: str) -> dict[str, Job]:
    """Find the public functions in `packages` (default: all) whose first parameters are `spark` and `inputs`."""
    jobs = {}
    for package in (
        import_module(f"tallyloom.{name}") for name in packages or JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "inputs",
                ]:
                    jobs[name] = function
    return jobs
