"""Discovery of the jobs that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siltworks import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable, module_name: str) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = function.__module__ == module_name and not function.__name__.startswith(
        "_"
    )
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_jobs() -> dict[str, Job]:
    """Return all public batch and streaming ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for package in (streaming, plans)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if _is_job(function, module.name)
    }
