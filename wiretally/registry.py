"""Discovery of the queries that run against a dataset directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_TRAFFIC_PACKAGES = ("wiretally.batch", "wiretally.plans", "wiretally.streaming")


def discover_dataset_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the network traffic `queries` modules, keyed by name."""
    return {
        name: function
        for package in _TRAFFIC_PACKAGES
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
        if module.name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
