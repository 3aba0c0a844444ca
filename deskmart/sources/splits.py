"""Access to the input splits of text files, for readers whose records may span split boundaries."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def with_split_metadata(text_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file`` and ``split`` IDs and the split's offset (``place``).

    ``is_part`` is true if the file has multiple splits, and ``partition`` identifies the task that reads the split.
    """
    spark = text_df.sparkSession
    lines = text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_block_start AS place",
        "_metadata.file_block_length < _metadata.file_size AS is_part",
        "binary(value) AS line",
        *extra_columns,
    )
    # Spark recomputes split sizes for every action from the available cores. Pin the splits so all passes agree.
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )
    return pinned_df.withColumn("partition", spark_partition_id())


def filter_multi_split_files(lines: DataFrame) -> DataFrame:
    """Filter ``with_split_metadata`` output to multi-split files, pruning partitions that hold only whole files."""
    partitions = lines._jdf.queryExecution().toRdd().partitions()
    partition_ids = [
        p.index()
        for p in partitions
        if any(split.length() < split.fileSize() for split in p.files())
    ]
    return select_partitions(lines, partition_ids).filter("is_part")


def select_partitions(lines: DataFrame, partition_ids: Iterable[int]) -> DataFrame:
    """Prune ``with_split_metadata`` output to the given partitions. A ``partition`` filter would still scan all."""
    spark = lines.sparkSession
    partition_filter = spark._jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    pruning_rdd_class = getattr(spark._jvm, "org.apache.spark.rdd.PartitionPruningRDD")
    pruned_rdd = pruning_rdd_class.create(
        lines._jdf.queryExecution().toRdd(), partition_filter
    )
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            pruned_rdd, lines._jdf.schema(), False
        ),
        spark,
    )


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Group a partition's lines by split ID and the split's offset in the file."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = 1 + np.flatnonzero(np.diff(batch["split"].to_numpy()))
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(),
        lambda batch: (batch["split"][0].as_py(), batch["place"][0].as_py()),
    )
