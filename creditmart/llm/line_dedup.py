"""Deleting runs of lines that stood earlier in the corpus, found by winnowing.

A *window* is the shortest run from a line on that is long enough to count. The line with the least
hash in each window is a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Any repeated run that
counts holds a whole window, so its copies are certain to share a fingerprint.

Pairing all positions of a fingerprint would be quadratic for boilerplate, and pairing each with the
first alone would miss runs that only later documents share. So all positions are extended at once,
and those that still agree after the same extension are grouped. Built-in functions do everything.
"""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from creditmart.llm.arrays import let, merge_ranges, slice_outside_ranges
from creditmart.llm.scratch import Materializer, materialize, scratch_workspace

MIN_LINES = 3
MIN_CHARS = 200

# The hash of the text tells apart rows that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


class NearDuplicateConfig(NamedTuple):
    """Texts with a Jaccard similarity of `threshold` or more on shingles of `shingle_words`."""

    shingle_words: int
    threshold: float


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int | None = MIN_CHARS
) -> DataFrame:
    """Each row of `docs` as `doc_id`, the remaining `text`, `n_removed_lines` and `removed_runs`.

    A run of lines counts if it has `min_lines` lines or, unless that is None, `min_chars`
    characters. It is deleted if the same run starts earlier, in the same text or under a smaller
    `doc_id`. So the first copy of every line stays. `removed_runs` are half-open ranges of line
    numbers, from 0.

    Lines end at line feeds and compare by a 64-bit hash, without outer white space. Blank lines
    neither count nor break a run, and go only when they lie inside one. Null and empty texts and
    rows without an id stay as they are. Equal rows are one document and get equal results; rows
    that only share an id are ordered by a hash of their text. Other columns are ignored, and no
    rows give no rows.
    """
    runs = coalesce("runs", array())
    removed = aggregate(
        runs, lit(0), lambda total, run: total + run["end"] - run["start"]
    )
    return _add_deduplicated_text(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(
        "doc_id",
        col("remaining").alias("text"),
        removed.cast("long").alias("n_removed_lines"),
        runs.alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int | None = MIN_CHARS,
    near_copies: NearDuplicateConfig | None = None,
) -> DataFrame:
    """`docs` with the texts that `dedup_lines` leaves, less the rows that it empties.

    With `near_copies`, a row also goes if it is a near copy of a document with a smaller id in
    which one of its deleted runs first stood. Both texts are compared as they were given.
    """
    return (
        _add_deduplicated_text(docs, min_lines, min_chars, near_copies)
        .filter(col("runs").isNull() | col("remaining").rlike(r"\S"))
        .select(col("row").withField("text", col("remaining")).alias("row"))
        .select("row.*")
    )


def _add_deduplicated_text(
    docs: DataFrame,
    min_lines: int,
    min_chars: int | None,
    near_copies: NearDuplicateConfig | None = None,
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    text = col("row.text")
    with scratch_workspace(docs.sparkSession) as store:
        identified = rows.filter(col("doc_id").isNotNull())
        hashed = store(
            identified.select(*DOCUMENT_KEY, _hash_lines(text).alias("lines"))
        )
        hashed = hashed.withColumn(
            "widths", _compute_window_widths(col("lines"), min_lines, min_chars)
        )
        anchored = hashed.join(
            _find_anchors(store(_winnow_fingerprints(hashed)), store), DOCUMENT_KEY
        )
        later = _find_duplicate_extensions(
            store(_extend_anchors(anchored, min_lines)), store
        )
        runs = materialize(_merge_extensions(later))
        if near_copies is not None:
            copies = materialize(
                _find_near_duplicates_of_sources(rows, later, near_copies, store)
            )
            rows = rows.join(copies.hint("shuffle_hash"), DOCUMENT_KEY, "anti")

    kept = array_join(
        flatten(slice_outside_ranges(split(text, "\n"), col("runs"))), "\n"
    )
    remaining = when(col("runs").isNull(), text).otherwise(kept)
    # The runs grow with the corpus, so they are never broadcast. A hash join spares sorting texts.
    return rows.join(runs.hint("shuffle_hash"), DOCUMENT_KEY, "left").withColumn(
        "remaining", remaining
    )


def _hash_lines(text: Column) -> Column:
    """The `number`, `hash` and `chars` of each line that is not blank."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    lines = transform(
        trimmed,
        lambda line, number: struct(
            number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        ),
    )
    return F.filter(lines, lambda line: line["chars"] > 0)


def _compute_window_widths(
    lines: Column, min_lines: int, min_chars: int | None
) -> Column:
    """The number of lines in the window from each line on; null where the text ends too soon."""

    def counts(start: Column, width: Column) -> Column:
        chars = aggregate(
            F.slice(lines, start + 1, width)["chars"], lit(0), lambda a, b: a + b
        )
        is_long = lit(False) if min_chars is None else chars >= min_chars
        return (start + width <= size(lines)) & ((width == min_lines) | is_long)

    widths = sequence(lit(1), lit(min_lines))
    return transform(
        lines,
        lambda _, start: get(F.filter(widths, lambda width: counts(start, width)), 0),
    )


def _get_window_hashes(start: Column) -> Column:
    """The line hashes of the window from `start` on."""
    return F.slice("lines", start + 1, col("widths")[start])["hash"]


def _winnow_fingerprints(hashed: DataFrame) -> DataFrame:
    """The `position` and `hash` of each line that is the leftmost minimum of some window."""

    def least_line(start: Column) -> Column:
        place = let(
            _get_window_hashes(start),
            lambda hashes: array_position(hashes, array_min(hashes)),
        )
        return start + place.cast("int") - 1

    minima = array_distinct(
        array_compact(transform("widths", lambda _, at: least_line(at)))
    )
    prints = transform(
        minima,
        lambda at: struct(at.alias("position"), col("lines")[at]["hash"].alias("hash")),
    )
    return hashed.select(*DOCUMENT_KEY, inline(prints))


def _find_anchors(fingerprints: DataFrame, store: Materializer) -> DataFrame:
    """Per document, as `anchors`, the positions of the fingerprints that occur elsewhere too."""
    shared = store(fingerprints.groupBy("hash").count().filter(col("count") > 1))
    return (
        fingerprints.join(shared, "hash", "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("position").alias("anchors"))
    )


def _extend_anchors(anchored: DataFrame, min_lines: int) -> DataFrame:
    """The runs of up to `min_lines` lines that count, reached by extending anchors both ways.

    A longer repeated run is a chain of these, from one anchor to the next.
    """
    lines, widths = col("lines"), col("widths")
    # It takes two lines to enclose a blank one.
    longest = max(min_lines, 2)

    def backwards(anchor: Column) -> Column:
        starts = sequence(greatest(anchor - min_lines + 1, lit(0)), anchor)
        return F.filter(starts, lambda start: widths[start].isNotNull())

    def forwards(start: Column) -> Column:
        return transform(
            sequence(widths[start], F.least(lit(longest), size(lines) - start)),
            lambda width: struct(
                xxhash64(F.slice(lines, start + 1, width)["hash"]).alias("run_hash"),
                lines[start]["number"].alias("start"),
                (lines[start + width - 1]["number"] + 1).alias("end"),
            ),
        )

    starts = array_distinct(flatten(transform("anchors", backwards)))
    return anchored.select(*DOCUMENT_KEY, inline(flatten(transform(starts, forwards))))


def _find_duplicate_extensions(extensions: DataFrame, store: Materializer) -> DataFrame:
    """The extensions that are not the first of their kind, each with that one's `first_place`."""
    place = struct(*DOCUMENT_KEY, "start")
    firsts = store(
        extensions.groupBy("run_hash")
        .agg(F.min(place).alias("first_place"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return extensions.join(firsts, "run_hash").filter(place > col("first_place"))


def _merge_extensions(extensions: DataFrame) -> DataFrame:
    """Per document, its `extensions` chained into `runs`."""
    return (
        extensions.groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("runs"))
        .withColumn("runs", merge_ranges(col("runs")))
    )


def _find_near_duplicates_of_sources(
    rows: DataFrame,
    later: DataFrame,
    near_copies: NearDuplicateConfig,
    store: Materializer,
) -> DataFrame:
    """The documents that are near copies of a *source*, where one of their runs first stood.

    A run has one source, so the pairs are no more than the runs, however common a line is.
    """
    least = Fraction(near_copies.threshold).limit_denominator(10_000)
    document = struct(*DOCUMENT_KEY).alias("document")
    pairs = store(
        later.filter(col("doc_id") > col("first_place.doc_id"))
        .select(document, col("first_place").dropFields("start").alias("source"))
        .distinct()
    )
    paired = store(pairs.select(inline(array("document", "source"))).distinct())
    shingles = _hash_shingles(col("text"), near_copies.shingle_words)
    sets = store(
        rows.select(*DOCUMENT_KEY, "row.text")
        .join(paired.hint("shuffle_hash"), DOCUMENT_KEY, "semi")
        .distinct()
        .select(document, shingles.alias("shingles"))
        .withColumn("size", size("shingles").cast("long"))
    )
    sources = sets.toDF("source", "source_shingles", "source_size")

    def reaches(part: Column, whole: Column) -> Column:
        return part.cast("long") * least.denominator >= whole * least.numerator

    def joined(ends: DataFrame) -> DataFrame:
        return ends.join(sets.hint("merge"), "document").join(
            sources.hint("merge"), "source"
        )

    # Sizes alone rule out most pairs, before any shingles are shuffled for them.
    sizes = col("size"), col("source_size")
    possible = reaches(F.least(*sizes), greatest(*sizes))
    pairs = store(joined(pairs).filter(possible).select("document", "source"))
    shared = size(array_intersect("shingles", "source_shingles"))
    similar = let(shared, lambda both: reaches(both, sum(sizes) - both))
    return joined(pairs).filter(similar).select("document.*")


def _hash_shingles(text: Column, width: int) -> Column:
    """The distinct shingles that `shingle_set` defines, hashed by built-in functions."""

    def hashed(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    folded = translate(make_valid_utf8(text), ascii_uppercase, ascii_lowercase)
    return array_distinct(let(array_remove(split(folded, r"\s+"), ""), hashed))
