"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from pitchledger import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions that require only ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
