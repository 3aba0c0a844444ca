"""Change detection for stored data using only file listing metadata, without opening any files."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def compute_signatures(
    spark: SparkSession, paths: list[str], group_key: Column
) -> dict[str, int]:
    """Return a hash per file group that changes when a file is added, removed or rewritten.

    ``group_key`` is a low-cardinality expression over the ``path`` column. Files Spark's readers skip are excluded.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return dict(
        listing.groupBy(group_key)
        .agg(bit_xor(xxhash64("path", "length", "modificationTime")))
        .collect()
    )
