"""Helpers for naming and defining columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal ``name``."""
    return col(quoted(name))


def array_literal(values: list, data_type: str) -> Column:
    """Build one ``data_type`` literal from a possibly long or nested list; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def prevent_inlining(expr: Column) -> Column:
    """Wrap a new column's expression so that downstream filters and expressions do not recompute it.

    The optimizer inlines a column's definition into every filter on it, but it cannot inline through a generator.
    """
    return explode(array(expr))
