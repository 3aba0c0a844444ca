"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its
input columns. All columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from deskmart.llm import byte_bpe, decontamination, pii, quality, simhash
from deskmart.llm.pii_examples import generate_synthetic_examples
from deskmart.llm.queries import BYTE_VOCABULARY, read_table
from deskmart.llm.vocabularies import read_ranks, resolve_tokenizer_path
from deskmart.operators.sizing import repartition_small_scan
from deskmart.session import build_session
from deskmart.sources import listings, scratch
from deskmart.sources.feeds import feed_path
from deskmart.sources.published import PublishedTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike the trusted set. Null and empty texts count as short."""
    return quality.drop_low_quality(
        docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Null text stays null."""
    redacted_df = pii.redact_pii(docs, pii.fit_pii(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids``, with ``n_tokens`` and a round-trip check. Null text yields no ids."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.encode(docs, ranks, round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded").cast("string") == coalesce("text", lit(""))).alias(
            "round_trip_ok"
        ),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stage(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but publish each result under its stage name in ``output_dir`` and return them all.

    A rerun skips completed stages. If any file in the three input tables has changed, all stages are recomputed.
    Code and vocabulary changes are not detected and require a new output directory.
    """
    input_paths = [
        feed_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    input_signatures = listings.compute_signatures(spark, input_paths, lit("inputs"))
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = PublishedTable(spark, f"{output_dir}/{name}")
        version = table.current()
        if version is None or version.notes != input_signatures:
            version = table.replace(
                stage(spark, repartition_small_scan(docs), sf_dir), **input_signatures
            )
        docs = results[name] = table.read(version)
    return results


def main() -> None:
    """Run or resume the pipeline, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="where each stage's result is published")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline", args.local_cores)
    for name, stage_df in run_with_checkpoints(
        spark, args.data_dir, args.output_dir
    ).items():
        print(f"{name}: {stage_df.count()} documents")


if __name__ == "__main__":
    main()
