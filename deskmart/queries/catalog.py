"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskmart.queries import (
    audit,
    customers,
    kpis,
    learning,
    manuals,
    quality,
    retrieval,
    steps,
    streams,
    telemetry,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        kpis,
        customers,
        telemetry,
        quality,
        warehouse,
        learning,
        manuals,
        retrieval,
        audit,
        streams,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
