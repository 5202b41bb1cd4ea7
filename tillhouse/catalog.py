"""Discovery of entry points: public functions that take a SparkSession and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audit", "reports", "streaming", "learning")


def discover_entry_points(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs and queries in the given packages (default: all), keyed by name."""
    entry_points = {}
    for package_name in packages or PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            entry_points |= {
                name: func
                for name, func in functions
                if _is_entry_point(func, module_info.name)
            }
    return entry_points


def _is_entry_point(func: Callable, module_name: str) -> bool:
    if func.__module__ != module_name or func.__name__.startswith("_"):
        return False
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )
