"""Queries that run each corpus operator over the full ``documents`` table and return one row per document.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text) as ``<name>.parquet``. Trained operators exclude one fold from training, flagged
``held_out``, on which their accuracy can be evaluated. Long results are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from deskmart.llm import (
    byte_bpe,
    decontamination,
    language,
    likelihood,
    pii,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from deskmart.llm.pii_candidates import PII_KINDS
from deskmart.llm.pii_examples import generate_synthetic_examples
from deskmart.llm.vocabularies import read_ranks, resolve_tokenizer_path
from deskmart.operators.sizing import repartition_small_scan
from deskmart.sources.feeds import feed_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(feed_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels, holding out one of five folds."""
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(_read_documents(spark, data_dir), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "n_toxic_windows",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's base PII spans, and list all spans as ``kind:start:end``."""
    detections = pii.find_pii(
        _read_documents(spark, data_dir),
        pii.fit_pii(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                concat(*(filter_by_kind(spans, kind) for kind in PII_KINDS)),
                pii.describe_span,
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the heuristic and likelihood-ratio filters."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each text, and report what was removed."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", col("shared_bytes") > 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds; ``rejected`` flags low-margin predictions."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and of the decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.encode(
        _read_documents(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts = token_counts.count_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_VOCABULARY).read_bytes(),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained with one of seven folds held out."""
    held_out = _in_fold(2, of=7)
    vocabulary = likelihood.UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY).read_bytes()
    )
    scored = likelihood.score_likelihood(
        _read_documents(spark, data_dir), vocabulary, ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the document id hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
