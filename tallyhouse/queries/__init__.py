"""Every job and report as a function of a session and a folder that returns a DataFrame.

A *report* takes either a warehouse folder or a folder of landed feeds. A *load* takes a folder of
landed feeds and returns what it stored; it writes to the ``warehouse`` given, or else to a scratch
warehouse that lasts as long as the application, which makes it a dry run. Jobs that work from
stored tables, such as the mart refreshes, also take a warehouse folder and then work in place.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all queries: the public functions of this package's modules."""
    modules = (
        importlib.import_module(f"{__name__}.{found.name}")
        for found in pkgutil.iter_modules(__path__)
        if not found.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
