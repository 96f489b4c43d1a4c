"""Column expressions for arrays of spans, each with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

_RUNNING_TOTAL_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Catalyst would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct with integer ``start`` and ``end`` fields."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return coalesce(spans, array().cast("array<struct<start: int, end: int>>"))


def spans_from_bounds(starts: Column, ends: Column) -> Column:
    """Sort starts and ends independently and zip them into spans, preserving each position's coverage count."""
    return zip_with(sort_array(starts), sort_array(ends), span)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(ordered: Column) -> Column:
        gap_at_edge = lit(True)
        first_spans = F.filter(
            ordered,
            lambda x, i: coalesce(get(ordered, i - 1)["end"] < x["start"], gap_at_edge),
        )
        last_spans = F.filter(
            ordered,
            lambda x, i: coalesce(x["end"] < get(ordered, i + 1)["start"], gap_at_edge),
        )
        return zip_with(first_spans["start"], last_spans["end"], span)

    return let(
        let(
            spans,
            lambda unsorted: spans_from_bounds(unsorted["start"], unsorted["end"]),
        ),
        merge_sorted,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the span lengths. Spans must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(start, length)`` to the gaps before, between and after merged spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: extract(start, end - start))


def running_totals(numbers: Column) -> Column:
    """Return prefix sums with a leading 0. Sums are computed in blocks because each append copies the array."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(
            lit(1), size(values) + 1, lit(_RUNNING_TOTAL_BLOCK_SIZE)
        )
        return transform(
            block_starts,
            lambda start: F.slice(values, start, _RUNNING_TOTAL_BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(
            lit(0),
            transform(blocks, lambda b: aggregate(b, lit(0), lambda acc, x: acc + x)),
        )
        sums = zip_with(
            F.slice(offsets, 1, size(blocks)),
            blocks,
            lambda offset, block: F.slice(
                prefix_sums(offset, block), 2, _RUNNING_TOTAL_BLOCK_SIZE
            ),
        )
        return array_prepend(flatten(sums), 0)

    return let(let(numbers, split_into_blocks), accumulate_blocks)
