"""Learn a lexicon of insults and their strengths from a bounded set of labelled examples.

Some words are abusive in any context. Others also have benign uses and only indicate toxicity when
repeated. Those get a fractional strength, so that evidence must accumulate across clauses.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    length,
    make_valid_utf8,
    xxhash64,
)

from creditmart.llm.scratch import scratch_workspace
from creditmart.llm.toxic_grammar import INSULTS, STEM, count_unhedged_terms
from creditmart.llm.words import text_slices

# A term and the minimum number of clauses in a text that must contain it.
Cue = tuple[str, int]
OCCURRENCE_THRESHOLDS = (1, 2, 3)

# Page size for collecting cues to the driver. It bounds memory and does not affect the result.
PAGE_CUES = 5_000

# A cue must cover MIN_GAIN toxic examples that no better cue covers. Each clean example that
# contains the cue reduces its gain by CLEAN_EXAMPLE_WEIGHT.
MIN_GAIN = 3
CLEAN_EXAMPLE_WEIGHT = 5
# An insult that always co-occurs with others needs this gain over each selected cue individually.
MIN_SUPPLEMENTARY_GAIN = 10

SEED_TERM_STRENGTH = 0.9

# Sets of toxic examples are integer bitmaps. A `part` is a partial bitmap offset by `first`.
CUE_COUNTS_SCHEMA = "term string, times int, in_toxic long, in_clean long, part struct<first long, bits binary>"
CUE_COUNTS_ARROW_TYPE = pa.struct(
    {
        "term": pa.string(),
        "times": pa.int32(),
        "in_toxic": pa.int64(),
        "in_clean": pa.int64(),
        "part": pa.struct({"first": pa.int64(), "bits": pa.binary()}),
    }
)


class Candidate(NamedTuple):
    """A cue with its clean example count and a bitmap (`holders`) of the toxic examples it covers."""

    term: str
    times: int
    in_clean: int
    holders: int

    def gain(self, covered: int) -> int:
        """Return the number of its toxic examples not yet `covered`, minus the clean example penalty."""
        return (
            self.holders & ~covered
        ).bit_count() - CLEAN_EXAMPLE_WEIGHT * self.in_clean

    def rank(self, covered: int) -> tuple[int, int, int, str]:
        """Return a best-first sort key that matches the ordering in `_collect_top_candidates`."""
        return (
            -self.gain(covered),
            self.times,
            -len(self.term.removesuffix(STEM)),
            self.term,
        )

    def precision(self, expected: float) -> float:
        """Return the fraction of matching examples that are toxic, smoothed towards `expected`."""
        toxic_count = self.holders.bit_count()
        return (toxic_count + 2 * expected) / (toxic_count + self.in_clean + 2)


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Return strengths for the seed insults and the terms learned from distinct (`toxic`, `text`) rows.

    A term's strength is its precision divided by its occurrence threshold.
    """
    with scratch_workspace(examples.sparkSession) as materialize:
        candidates = materialize(_build_candidates(examples))
        seed_cues = _collect_candidates(candidates.filter(_is_seed_term()))
        selected = _add_greedy_cover_cues(
            candidates, [cue for cue in seed_cues if cue.gain(0) > 0]
        )
        selected = _add_supplementary_cues(candidates, selected)
    return (
        dict(sorted((cue.term, cue.precision(0) / cue.times) for cue in selected))
        | dict.fromkeys(INSULTS, SEED_TERM_STRENGTH)
        | {cue.term: cue.precision(SEED_TERM_STRENGTH) for cue in seed_cues}
    )


def _is_seed_term() -> Column:
    return col("term").isin(INSULTS) & (col("times") == 1)


def _build_candidates(examples: DataFrame) -> DataFrame:
    """Return all eligible cues, with the `Candidate` fields and their initial `gain`."""
    texts = examples.select(
        "toxic", xxhash64("text").alias("key"), make_valid_utf8("text").alias("text")
    )
    bit_positions = {
        row.key: n
        for n, row in enumerate(texts.filter("toxic").select("key").collect())
    }
    return (
        texts.mapInArrow(partial(_count_cues, numbers=bit_positions), CUE_COUNTS_SCHEMA)
        .groupBy("term", "times")
        .agg(
            F.sum("in_clean").alias("in_clean"),
            (F.sum("in_toxic") - CLEAN_EXAMPLE_WEIGHT * F.sum("in_clean")).alias(
                "gain"
            ),
            collect_list("part").alias("holders"),
        )
        .filter(_is_seed_term() | (col("gain") >= MIN_GAIN))
        .withColumn("holders", arrow_udf(_merge_bitmaps, "binary")("holders"))
    )


def _add_greedy_cover_cues(
    candidates: DataFrame, initial_cues: Sequence[Candidate]
) -> list[Candidate]:
    """Return `initial_cues` plus cues selected by lazy greedy set cover of the toxic examples.

    A benign word that merely co-occurs with an insult has no gain once that insult is selected.
    Gains never increase, so the best cue in a page is the global best as long as it ranks no worse
    than the page's last cue originally did. After that, all cues are reranked on uncovered examples.
    """
    selected = list(initial_cues)
    covered = reduce(or_, (cue.holders for cue in selected), 0)
    has_more = True
    while has_more:
        scored = candidates.withColumn("gain", _min_marginal_gain([covered]))
        page = _collect_top_candidates(scored.filter(col("gain") >= MIN_GAIN))
        has_more = len(page) == PAGE_CUES
        heap = [(cue.rank(covered), cue) for cue in page]
        cutoff = heap[-1] if has_more else None
        while heap and (cutoff is None or heap[0] <= cutoff):
            rank, cue = heapq.heappop(heap)
            if cue.rank(covered) == rank:
                selected.append(cue)
                covered |= cue.holders
            elif cue.gain(covered) >= MIN_GAIN:
                heapq.heappush(heap, (cue.rank(covered), cue))
    return selected


def _add_supplementary_cues(
    candidates: DataFrame, initial_cues: Sequence[Candidate]
) -> list[Candidate]:
    """Return `initial_cues` plus cues that add no coverage but are not redundant with any one cue."""
    selected = list(initial_cues)
    has_more = bool(selected)
    while has_more:
        min_gain = _min_marginal_gain([cue.holders for cue in selected])
        page = _collect_top_candidates(
            candidates.filter(min_gain >= MIN_SUPPLEMENTARY_GAIN)
        )
        has_more = len(page) == PAGE_CUES
        for cue in page:
            if all(
                cue.gain(other.holders) >= MIN_SUPPLEMENTARY_GAIN for other in selected
            ):
                selected.append(cue)
    return selected


def _min_marginal_gain(covered_bitmaps: Sequence[int]) -> Column:
    """Return the minimum of a candidate's marginal gains over each of the `covered_bitmaps`."""

    def count_min_uncovered(encoded_bitmaps: pa.Array) -> pa.Array:
        bitmaps = map(int.from_bytes, encoded_bitmaps.to_pylist())
        counts = [
            min((bitmap & ~covered).bit_count() for covered in covered_bitmaps)
            for bitmap in bitmaps
        ]
        return pa.array(counts, pa.int64())

    min_uncovered_udf = arrow_udf(count_min_uncovered, "long").asNondeterministic()
    return min_uncovered_udf("holders") - CLEAN_EXAMPLE_WEIGHT * col("in_clean")


def _collect_top_candidates(candidates: DataFrame) -> list[Candidate]:
    term_length = length("term") - col("term").endswith(STEM).cast("int")
    ranked = candidates.orderBy(desc("gain"), "times", term_length.desc(), "term")
    return _collect_candidates(ranked.limit(PAGE_CUES))


def _collect_candidates(candidates: DataFrame) -> list[Candidate]:
    return [
        Candidate(row.term, row.times, row.in_clean, int.from_bytes(row.holders))
        for row in candidates.collect()
    ]


def _extract_cues(text: str) -> Iterator[Cue]:
    return (
        (term, threshold)
        for term, count in count_unhedged_terms(text).items()
        for threshold in OCCURRENCE_THRESHOLDS[:count]
    )


def _count_cues(
    batches: Iterable[pa.RecordBatch], numbers: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each cue's example counts and toxic example bitmap, one slice of texts at a time.

    `numbers` maps each toxic example's key to its bit position.
    """
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            examples = batch[text_slice].to_pylist()
            bit_offset = min(
                (numbers[row["key"]] for row in examples if row["toxic"]), default=0
            )
            toxic_bitmaps, clean_counts = defaultdict(int), Counter()
            for example in examples:
                cues = _extract_cues(example["text"] or "")
                if example["toxic"]:
                    bit = 1 << numbers[example["key"]] - bit_offset
                    for cue in cues:
                        toxic_bitmaps[cue] |= bit
                else:
                    clean_counts.update(cues)
            rows = [
                (
                    *cue,
                    bits.bit_count(),
                    clean_counts.pop(cue, 0),
                    (bit_offset, _bitmap_to_bytes(bits)),
                )
                for cue, bits in toxic_bitmaps.items()
            ]
            rows += [(*cue, 0, count, None) for cue, count in clean_counts.items()]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, CUE_COUNTS_ARROW_TYPE)
            )


def _merge_bitmaps(parts: pa.Array) -> pa.Array:
    merged = (
        reduce(
            or_,
            (
                int.from_bytes(part["bits"]) << part["first"]
                for part in cue_parts.as_py()
            ),
            0,
        )
        for cue_parts in parts
    )
    return pa.array([_bitmap_to_bytes(bits) for bits in merged], pa.binary())


def _bitmap_to_bytes(bits: int) -> bytes:
    return bits.to_bytes((bits.bit_length() + 7) // 8)
