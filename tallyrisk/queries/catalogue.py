"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyrisk.queries import (
    features,
    ingest,
    keywords,
    maintenance,
    measures,
    modelling,
    profiling,
    quality,
    repair,
    scoring,
    service,
    streams,
)

MODULES = (
    features,
    measures,
    quality,
    repair,
    profiling,
    keywords,
    ingest,
    maintenance,
    scoring,
    service,
    streams,
    modelling,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
