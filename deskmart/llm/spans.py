"""Column expressions for text spans. All run in near-linear time, however many spans a text has."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers.

    Uses recursive doubling because appending to an array would take quadratic time.
    """

    def combine_with_lag(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, index: combine(value, array_lag(acc, index, offset))
        )

    def scan(elements: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(elements) + 1).cast("int")),
            elements,
            combine_with_lag,
        )

    return let(values, scan)


def array_lag(values: Column, index: Column, offset: Column | int = 1) -> Column:
    """Return the element ``offset`` positions before ``index``, or 0 if that is before the start of the array."""
    return coalesce(get(values, index - offset), lit(0))


def gaps_between(spans: Column, n_bytes: Column) -> Column:
    """Return the ``(byte_start, byte_end)`` gaps before, between and after sorted spans in a text of ``n_bytes``."""
    return zip_with(
        concat(array(lit(0)), spans["byte_end"]),
        concat(spans["byte_start"], array(n_bytes)),
        lambda start, end: struct(
            start.alias("byte_start"), greatest(start, end).alias("byte_end")
        ),
    )


def union(spans: Column, n_bytes: Column) -> Column:
    """Merge overlapping or adjacent spans in a text of ``n_bytes`` and return them in ascending order."""

    def complement(sorted_spans: Column) -> Column:
        return F.filter(
            gaps_between(sorted_spans, n_bytes),
            lambda gap: gap["byte_end"] > gap["byte_start"],
        )

    def with_running_max_ends(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["byte_end"], greatest)
        return zip_with(
            sorted_spans, max_ends, lambda span, end: span.withField("byte_end", end)
        )

    return let(
        let(let(sort_array(spans), with_running_max_ends), complement), complement
    )


def replace_spans(text_bytes: Column, spans: Column, replacements: Column) -> Column:
    """Replace each of the sorted byte ``spans`` with its entry in ``replacements``, or remove it if it has none."""

    def rebuild_text(data: Column) -> Column:
        def build_segment(gap: Column, index: Column) -> Column:
            gap_bytes = data.substr(
                gap["byte_start"] + 1, gap["byte_end"] - gap["byte_start"]
            )
            return concat_ws("", gap_bytes.cast("string"), get(replacements, index))

        return array_join(
            transform(gaps_between(spans, length(data)), build_segment), ""
        )

    return let(text_bytes, rebuild_text)
