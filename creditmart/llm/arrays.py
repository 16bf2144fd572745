"""Column expressions over arrays, made of built-in functions only."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, even where `body` uses it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(array: Column) -> Column:
    """The positions of the elements of `array`, from 0."""
    return transform(array, lambda _, index: index)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Each element combined with all before it: prefix sums, unless `combine` says otherwise.

    The reach doubles at each step, which takes n log n work. Appending to an array would take n².
    """

    def widen(totals: Column, step: Column) -> Column:
        return let(
            F.pow(2, step).cast("int"),
            lambda reach: transform(
                totals,
                lambda total, at: when(at < reach, total).otherwise(
                    combine(totals[at - reach], total)
                ),
            ),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, widen)

    return let(values, scan)


def merge_ranges(ranges: Column) -> Column:
    """The union of half-open ranges from `start` to `end`, as sorted ranges that lie apart."""

    def merge(ordered: Column, reached: Column) -> Column:
        openers = F.filter(
            indices(ordered),
            lambda at: (at == 0) | (ordered[at]["start"] > get(reached, at - 1)),
        )
        return let(
            openers,
            lambda firsts: transform(
                firsts,
                lambda first, nth: struct(
                    ordered[first]["start"].alias("start"),
                    reached[coalesce(get(firsts, nth + 1), size(ordered)) - 1].alias(
                        "end"
                    ),
                ),
            ),
        )

    bare = transform(
        ranges,
        lambda each: struct(each["start"].alias("start"), each["end"].alias("end")),
    )
    return let(
        sort_array(bare),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda reached: merge(ordered, reached),
        ),
    )


def slice_outside_ranges(array: Column, ranges: Column) -> Column:
    """The slices of `array` before, between and after sorted `ranges` that lie apart."""

    def cut(elements: Column, holes: Column) -> Column:
        return zip_with(
            array_prepend(holes["end"], 0),
            array_append(holes["start"], size(elements)),
            lambda start, end: F.slice(elements, start + 1, end - start),
        )

    return let(array, lambda elements: let(ranges, lambda holes: cut(elements, holes)))
