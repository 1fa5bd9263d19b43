"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelftrace.plans import (
    database,
    estimates,
    ingestion,
    maintenance,
    panels,
    prices,
    ranks,
    steps,
    streams,
)

MODULES = (
    ingestion,
    panels,
    database,
    maintenance,
    prices,
    ranks,
    streams,
    estimates,
    steps,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions defined in :data:`MODULES`, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
