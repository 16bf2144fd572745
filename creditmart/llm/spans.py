"""Find, format and redact text spans. Offsets are 0-based code points, with an exclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from creditmart.llm.arrays import let, merge_ranges, slice_outside_ranges, prefix_scan

CONTEXT_CHARS = 40


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must not match empty text.

    Each match has `start`, `end` and `text`, plus `before` and `after` context that stops at the
    neighbouring match. Null text has no matches. Offsets are cumulative lengths of the matches and
    the gaps between them, so the text is scanned at most twice regardless of the match count.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                F.right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: spans_when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        ),
    )


def spans_when(condition: Column, spans: Column) -> Column:
    """Return `spans` if `condition` is true, otherwise an empty array without evaluating `spans`."""
    return when(condition, spans).otherwise(array())


def sort_spans(spans_by_kind: Sequence[Column]) -> Column:
    """Concatenate the spans and sort by `start`. The sort is stable, so ties keep their input order."""
    return array_sort(
        concat(*spans_by_kind), lambda left, right: left["start"] - right["start"]
    )


def format_spans(spans: Column) -> Column:
    """Format `spans` as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each range of `text` covered by `spans` with `mask`. Overlapping spans are merged."""
    unmasked_segments = slice_outside_ranges(split(text, ""), merge_ranges(spans))
    masked = array_join(
        transform(unmasked_segments, lambda chars: array_join(chars, "")), mask
    )
    return when(size(spans) > 0, masked).otherwise(text)
