"""Column functions for arrays of spans: half-open intervals stored as structs with ``start`` and ``end`` fields."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted separately, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(sorted_bounds, merge_sorted_bounds)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each merged span of code points in ``text`` with ``marker``. Invalid UTF-8 becomes U+FFFD.

    Indexing by code point scans the string from the start, so the text is first split into fixed-size blocks.
    This takes linear time regardless of the number of spans, and memory for a few copies of the text.
    """

    def substring(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (
            F.floor(offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
        )
        return F.substr(
            F.concat_ws("", F.slice(blocks, first + 1, last - first + 1)),
            start % _BLOCK_SIZE + 1,
            end - start,
        )

    def extract_gaps(merged: Column, blocks: Column) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], F.size(blocks) * _BLOCK_SIZE)
        return F.zip_with(
            starts, ends, lambda start, end: substring(blocks, start, end)
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    gaps = bind_once(
        merge_spans(spans),
        lambda merged: bind_once(
            text_blocks, lambda blocks: extract_gaps(merged, blocks)
        ),
    )
    return F.array_join(gaps, marker)
