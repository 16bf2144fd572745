"""Detect benchmark contamination using approximate word-level matching.

An item that allows k edits is split into k + 1 segments. Since k edits cannot affect every segment,
each occurrence contains at least one exact segment match. Exact matches are cheap to find, and only
the text around them is verified, using the bit-parallel edit distance of Myers (1999).
"""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from creditmart.llm.arrays import merge_ranges
from creditmart.llm.scratch import materialize, scratch_workspace
from creditmart.llm.words import Words, map_texts, split_words, window_hashes

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 5

# Maximum number of words hashed into a segment's join key. Verification uses the whole item.
MAX_NGRAM_WORDS = 8

# Documents are prefiltered with a 2**26-bit Bloom filter, regardless of benchmark size. Most
# documents skip the segment join, and a false positive only adds one row to that join.
BLOOM_HASH_BITS = 26
BLOOM_HASH_SHIFTS = (0, 32)

NON_WORD_PATTERN = r"[^\p{L}\p{N}\p{M} \n]+"
UNSEGMENTED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

KEYED_WORDS_SCHEMA = (
    "words array<long>, keys array<struct<key long, start long, width long>>"
)


class NgramBloomFilter(NamedTuple):
    """Bloom filter over segment keys, with their n-gram `widths` and the broadcast `bits`."""

    widths: Sequence[int]
    bits: Broadcast

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the `keys` that may match a benchmark segment."""
        positions = np.arange(len(keys))
        for shift in BLOOM_HASH_SHIFTS:
            bit = (keys >> shift & (1 << BLOOM_HASH_BITS) - 1).view(np.int64)
            hits = np.flatnonzero(self.bits.value[bit >> 6] >> (bit & 63) & 1)
            positions, keys = positions[hits], keys[hits]
        return positions


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    with_short: bool = False,
) -> DataFrame:
    """Return each matching (`doc_id`, `item_id`) pair with its minimum word edit `distance`.

    An item of n words allows floor(n * `error_rate`) edits. Case and punctuation are ignored, and
    each character counts as a word in scripts written without spaces.

    Items shorter than `min_item_words` can match by chance, so they do not prove contamination.
    `with_short` includes their exact matches and adds a `short` flag column. Items with no words
    never match.

    Null and empty documents have no matches. Rows with the same id, including null, are searched
    independently and aggregated. Other columns are ignored; either input may be empty.
    """
    if not 0 <= error_rate < 1 or min_item_words < 1:
        raise ValueError(
            "the error rate must lie in [0, 1), and items need a word at least"
        )
    rate = Fraction(error_rate).limit_denominator(10_000)

    with scratch_workspace(docs.sparkSession) as store:
        extract_keys = partial(
            _extract_benchmark_keys,
            rate=rate,
            min_words=min_item_words,
            with_short=with_short,
        )
        items = store(
            _extract_join_keys(
                benchmark.select("item_id", "text").distinct(), "item_id", extract_keys
            )
        )
        segments = items.select(
            col("row").alias("item"),
            size("words").alias("length"),
            (size("keys") - 1).alias("budget"),
            inline("keys").alias("key", "offset", "width"),
        )
        bloom_filter = _build_bloom_filter(segments)
        candidate_docs = store(
            _extract_join_keys(
                docs, "doc_id", partial(_extract_candidate_keys, screen=bloom_filter)
            )
        )

        item_start = col("start") - col("offset")
        search_range = struct(
            greatest(item_start - col("budget"), lit(0)).cast("int").alias("start"),
            (item_start + col("length") + col("budget")).cast("int").alias("end"),
        )
        candidate_pairs = store(
            candidate_docs.select("row", inline("keys"))
            .join(segments, ["key", "width"])
            .groupBy("row", "item", "budget")
            .agg(collect_set(search_range).alias("stretches"))
        )
        passages = transform(
            merge_ranges(col("stretches")),
            lambda span: F.slice(
                "words", span["start"] + 1, span["end"] - span["start"]
            ),
        )
        distance_udf = arrow_udf(
            _compute_min_edit_distances, "long"
        ).asNondeterministic()
        matches = materialize(
            candidate_pairs.join(candidate_docs, "row")
            .select("doc_id", "item", "budget", passages.alias("passages"))
            .join(items.withColumnRenamed("row", "item"), "item")
            .withColumn("distance", distance_udf("words", "passages"))
            .filter(col("distance") <= col("budget"))
            .groupBy(
                "doc_id", "item_id", (size("words") < min_item_words).alias("short")
            )
            .agg(F.min("distance").alias("distance"))
        )
    return matches if with_short else matches.drop("short")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Summarise the benchmark matches for each row of `docs`.

    Returns `doc_id`, `contaminated`, `n_items`, `item_ids`, `least_distance` (null for clean rows)
    and `short_item_ids`. Exact matches of short items appear in `short_item_ids` and affect no
    other column. `options` are passed to `find_benchmark_matches`.
    """
    is_short = col("short")
    match_summary = (
        find_benchmark_matches(docs, benchmark, with_short=True, **options)
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(
            count_if(~is_short).alias("n_items"),
            sort_array(collect_list(when(~is_short, col("item_id")))).alias("item_ids"),
            F.min(when(~is_short, col("distance"))).alias("least_distance"),
            sort_array(collect_list(when(is_short, col("item_id")))).alias(
                "short_item_ids"
            ),
        )
    )
    n_items = coalesce("n_items", lit(0))
    join_condition = col("doc_id").eqNullSafe(col("matched_id"))
    return (
        docs.select("doc_id")
        .join(match_summary, join_condition, "left")
        .select(
            "doc_id",
            (n_items > 0).alias("contaminated"),
            n_items.alias("n_items"),
            coalesce("item_ids", array()).alias("item_ids"),
            "least_distance",
            coalesce("short_item_ids", array()).alias("short_item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` whose id is reported by `find_benchmark_matches`.

    Short items are ignored by default; use `flag_contaminated` to see where they occur.
    """
    contaminated_ids = find_benchmark_matches(docs, benchmark, **options).select(
        "doc_id"
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def min_substring_edit_distance(pattern: Sequence, texts: Iterable[Iterable]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of any of `texts`.

    The current column of the distance matrix is encoded as two bit vectors of +1 and -1 deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    min_distance = len(pattern)
    for text in texts:
        vert_pos = full_mask
        vert_neg = 0
        distance = len(pattern)
        for symbol in text:
            match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
            diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
            min_distance = min(min_distance, distance)
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
            vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _compute_min_edit_distances(patterns: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = zip(patterns, passages)
    return pa.array(
        [min_substring_edit_distance(p.as_py(), t.as_py()) for p, t in pairs],
        pa.int64(),
    )


def _extract_join_keys(
    df: DataFrame, id_column: str, extract_keys: Callable
) -> DataFrame:
    """Extract join keys and drop rows with none. The `row` id is stable only once materialized."""
    return (
        df.select(
            id_column,
            map_texts(extract_keys, col("text"), KEYED_WORDS_SCHEMA).alias("found"),
        )
        .filter(size("found.keys") > 0)
        .select(monotonically_increasing_id().alias("row"), id_column, "found.*")
    )


def _build_bloom_filter(segments: DataFrame) -> NgramBloomFilter:
    mask = (1 << BLOOM_HASH_BITS) - 1
    bits = [
        shiftrightunsigned("key", shift).bitwiseAND(mask) for shift in BLOOM_HASH_SHIFTS
    ]
    bit_blocks = (
        segments.select(explode(array(*bits)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << BLOOM_HASH_BITS - 6, np.int64)
    bitset[bit_blocks["place"].to_numpy()] = bit_blocks["bits"].to_numpy()
    widths = [row.width for row in segments.select("width").distinct().collect()]
    return NgramBloomFilter(
        widths, segments.sparkSession.sparkContext.broadcast(bitset)
    )


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), NON_WORD_PATTERN, " ")
    return split_words(
        pc.replace_substring_regex(normalized, UNSEGMENTED_SCRIPT_PATTERN, r" \0 ")
    )


def _extract_benchmark_keys(
    texts: pa.Array, rate: Fraction, min_words: int, with_short: bool
) -> pa.StructArray:
    """Return each item's word hashes and k + 1 segment keys, where k is its edit budget."""
    words = _normalize_and_tokenize(texts)
    ngram_hashes = window_hashes(words.hashes(), MAX_NGRAM_WORDS)
    starts, widths = [], []
    for item_start, length in zip(words.bounds().tolist(), words.per_row().tolist()):
        if length >= (1 if with_short else min_words):
            n_segments = int(length * rate) + 1 if length >= min_words else 1
            boundaries = item_start + np.arange(n_segments + 1) * length // n_segments
            starts.append(boundaries[:-1])
            widths.append(np.minimum(np.diff(boundaries), MAX_NGRAM_WORDS))
    return _build_keyed_words(words, ngram_hashes, starts, widths)


def _extract_candidate_keys(
    texts: pa.Array, screen: NgramBloomFilter
) -> pa.StructArray:
    """Return the n-gram keys that pass the Bloom filter, plus word hashes for texts with a hit."""
    words = _normalize_and_tokenize(texts)
    ngram_hashes = window_hashes(words.hashes(), max(screen.widths, default=1))
    starts, widths = [], []
    for width in screen.widths:
        hits = screen.passing(ngram_hashes[width])
        starts.append(hits[words.rows[hits] == words.rows[hits + width - 1]])
        widths.append(np.full(len(starts[-1]), width))
    return _build_keyed_words(words, ngram_hashes, starts, widths)


def _build_keyed_words(
    words: Words, ngram_hashes: dict[int, np.ndarray], starts: list, widths: list
) -> pa.StructArray:
    """Build `KEYED_WORDS_SCHEMA` rows for n-grams at `starts`. Rows without keys omit words."""
    starts, widths = (
        np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (starts, widths)
    )
    sort_order = np.argsort(starts)
    starts, widths = starts[sort_order], widths[sort_order]
    keys = np.zeros(len(starts), np.uint64)
    for width, hashes in ngram_hashes.items():
        keys[widths == width] = hashes[starts[widths == width]]

    row_offsets = words.bounds()
    key_offsets = np.searchsorted(starts, row_offsets)
    has_keys = np.diff(key_offsets) > 0
    word_offsets = np.append(0, np.cumsum(np.diff(row_offsets) * has_keys))
    fields = [keys.view(np.int64), starts - row_offsets[words.rows[starts]], widths]
    list_arrays = [
        pa.ListArray.from_arrays(
            word_offsets, ngram_hashes[1][has_keys[words.rows]].view(np.int64)
        ),
        pa.ListArray.from_arrays(
            key_offsets, pa.StructArray.from_arrays(fields, ["key", "start", "width"])
        ),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["words", "keys"])
