"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from graftline.queries import (
    analytics,
    audits,
    changes,
    loads,
    models,
    readings,
    reports,
    steps,
    streams,
)

MODULES = (loads, changes, reports, audits, analytics, models, streams, steps, readings)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
