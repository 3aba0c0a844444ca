"""Finding and redacting e-mail addresses, IP addresses, card numbers and phone numbers.

Generators propose overlapping candidates. Those in a standard form that pass its check, the base spans, always
count. Boosted trees judge the others by format and context, against a calibrated threshold for each kind. All of
it is one expression over the text: no shuffle, and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    exp,
    expr,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from deskmart.functions.columns import column, prevent_inlining, quoted
from deskmart.llm import blocks, boosting, learning
from deskmart.llm.pii_candidates import PII_KINDS, find_candidates
from deskmart.llm.spans import array_lag, let, replace_spans, prefix_scan
from deskmart.sources import scratch


@dataclass(frozen=True)
class PiiModel:
    """The trees, and for each kind the least log-odds of a candidate that is selected."""

    trees: Sequence[boosting.Tree]
    thresholds: Mapping[str, float]


def fit_pii(
    examples: DataFrame, max_examples: int = 100_000, miss_cost: float = 1.0
) -> PiiModel:
    """Train on rows of ``text`` and ``spans`` (kind, start, end), such as ``pii_examples.made_up_examples``.

    A candidate is right if it equals a span. Trees are fitted to at most ``max_examples`` candidates from two
    thirds of the texts. Thresholds make the fewest mistakes on all candidates of the other third, where a miss
    counts as ``miss_cost`` false alarms. A kind without right candidates there gets base spans only.
    """
    texts = examples.select(_sanitize_utf8("text").alias("text"), "spans")
    proposed = texts.select(
        xxhash64("text").alias("draw"), "spans", inline(find_candidates(col("text")))
    )
    is_right = exists(
        "spans",
        lambda span: describe_span(span)
        == describe_span(struct("kind", "start", "end")),
    )
    label = coalesce(is_right, lit(False)).cast("int")
    labelled = scratch.stage(
        proposed.filter("NOT is_base").select(
            "draw", "kind", "features", label.alias("label")
        )
    )
    counts = F.sum("label").alias("right"), F.sum(1 - col("label")).alias("wrong")

    sample = learning.sample_by_hash(labelled.filter("pmod(draw, 3) > 0"), max_examples)
    rows = sorted(sample.groupBy("features").agg(*counts).collect())
    trees = boosting.fit_trees(*map(np.array, zip(*rows))) if rows else [0.0]

    margin = F.round(expr(boosting.to_sql(trees, "features")), 2).alias("margin")
    histogram = (
        labelled.filter("pmod(draw, 3) = 0")
        .groupBy("kind", margin)
        .agg(*counts)
        .collect()
    )
    thresholds = {}
    for kind in PII_KINDS:
        margins, right, wrong = (
            np.array([row[1:] for row in histogram if row.kind == kind], float)
            .reshape(-1, 3)
            .T
        )
        thresholds[kind] = (
            learning.find_min_cost_threshold(margins, miss_cost * right, wrong)
            if right.any()
            else np.inf
        )
    return PiiModel(trees, thresholds)


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add ``spans``, in order of their start; null and empty texts have none.

    Each has ``kind``, ``start`` and ``end`` (code points from 0, end exclusive), ``byte_start``, ``byte_end``,
    ``is_base`` and the trees' ``probability``, which is 1 for a base span. Base spans of different kinds may
    overlap, and all stay. Any other span goes if it lies within another; of equal ones, the likeliest stays.
    """
    text = blocks.temp_column_name()
    found = blocks.temp_column_name()
    margins = blocks.temp_column_name()
    thresholds = create_map(
        *(lit(item) for entry in model.thresholds.items() for item in entry)
    )

    def judged(candidate: Column, margin: Column) -> Column:
        probability = when(candidate["is_base"], 1.0).otherwise(1 / (1 + exp(-margin)))
        span = candidate.dropFields("features").withField("probability", probability)
        return when(
            candidate["is_base"] | (margin >= thresholds[candidate["kind"]]), span
        )

    scores = f"transform({found}, candidate -> {boosting.to_sql(model.trees, 'candidate.features')})"
    rows = (
        docs.withColumn(text, _sanitize_utf8(text_col))
        .withColumn(found, prevent_inlining(find_candidates(col(text))))
        .withColumn(margins, expr(scores))
    )
    selected = F.filter(zip_with(found, margins, judged), lambda span: span.isNotNull())
    spans = _drop_nested_spans(_sort_spans(selected), keep_base=True)
    return blocks.with_struct_fields(rows, struct(spans.alias("spans"))).drop(
        text, found, margins
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of ``find_pii`` replaced by a mark such as ``[EMAIL]``, and otherwise unchanged.

    A span within another gets no mark of its own. A null text stays null.
    """
    found = find_pii(
        docs.select(struct("*").alias("row"), column(text_col).alias("text")), model
    )

    def redacted(spans: Column) -> Column:
        marks = transform(
            spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        )
        return let(
            marks,
            lambda own: replace_spans(
                _sanitize_utf8("text").cast("binary"), spans, own
            ),
        )

    text = when(
        size("spans") > 0,
        let(_drop_nested_spans(col("spans"), keep_base=False), redacted),
    )
    row = col("row").withField(
        quoted(text_col), text.otherwise(col("text").cast("string"))
    )
    return found.select(row.alias("row")).select("row.*")


def describe_span(span: Column) -> Column:
    """A span as ``kind:start:end``."""
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _sanitize_utf8(text_col: str) -> Column:
    """The text with U+FFFD for broken bytes, so that offsets mean the same to patterns and to slicing."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit("")))


def _sort_spans(spans: Column) -> Column:
    """By start; then the longest, the base and the likeliest first."""

    def keyed(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["is_base"],
            -span["probability"],
            span.alias("span"),
        )

    return sort_array(transform(spans, keyed))["span"]


def _drop_nested_spans(ordered: Column, keep_base: bool) -> Column:
    """The spans that reach further than all before them."""

    def reaching(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda reach: F.filter(
                spans,
                lambda span, at: (span["end"] > array_lag(reach, at))
                | (span["is_base"] & keep_base),
            ),
        )

    return let(ordered, reaching)
