"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``source``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "history",
    "incremental",
    "ingest",
    "insights",
    "learning",
    "plans",
    "quality",
    "refunds",
    "reporting",
    "streaming",
    "warehouse",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``JOB_PACKAGES`` keyed by name, sorted by package, module and name."""
    packages = [import_module(f"tallyloom.{name}") for name in JOB_PACKAGES]
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
