"""Discovery of runnable jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from lendlake import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the modules of ``lendlake.plans``, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{m.name}")
        for m in pkgutil.iter_modules(plans.__path__)
        if not m.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
