"""Column expressions for citation arrays of type ``ARRAY<STRUCT<archivo, fragmento>>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, lit, transform


def extract_cited_files(citations: Column) -> Column:
    """Extract cited file names, skipping null and empty ones and preserving order and duplicates."""
    return F.filter(citations["archivo"], lambda name: name != "")


def format_citations(citations: Column | str) -> Column:
    """Format citations as ``file#fragment``, joined by ``|``. Null fields render as empty strings."""

    def format_citation(citation: Column) -> Column:
        return concat_ws("", citation["archivo"], lit("#"), citation["fragmento"])

    return array_join(transform(citations, format_citation), "|")
