"""Job discovery: finds the public functions in ``plans`` and ``streaming`` that take ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from candor import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return jobs_in(*modules)


def jobs_in(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules`` by name. Imported functions are excluded regardless of signature."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
