"""Executor-side candidate generation and verification for the Jaccard join, on bounded inputs."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

OUTPUT_BATCH_ROWS = 100_000
DELTA_COLUMNS = 4096


class PostingEntry(NamedTuple):
    """A posting list entry: a set's `size` and `group`, and the shingle's 0-based `position` in it."""

    size: int
    position: int
    group: int


class CellMember(NamedTuple):
    """A set in a cell-pair comparison, representing `copies` documents."""

    left: int
    right: int
    cell: int
    set_id: int
    copies: int
    shingles: np.ndarray


def probe_posting_lists(
    batches: Iterable[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield batches of candidate group pairs from the posting lists in the `entries` column."""
    pairs = set()
    for batch in batches:
        for entries in batch["entries"]:
            fields = (field.to_pylist() for field in entries.values.flatten())
            pairs.update(probe(list(map(PostingEntry, *fields)), least))
            if len(pairs) >= OUTPUT_BATCH_ROWS:
                yield _to_record_batch(pairs, "left", "right")
                pairs = set()
    yield _to_record_batch(pairs, "left", "right")


def probe(
    entries: Sequence[PostingEntry], least: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield candidate group pairs by matching each entry against sets of equal or smaller size.

    `entries` must be sorted, so that entries of the same size form a block ordered by position. Once
    a set has too few shingles left to reach the required overlap, so does the rest of its block,
    which is skipped.
    """
    blocks = [(size, list(block)) for size, block in groupby(entries, itemgetter(0))]
    overlap_denominator = least.numerator + least.denominator
    for entry in entries:
        for size, block in blocks:
            min_overlap = -(
                -least.numerator * (entry.size + size) // overlap_denominator
            )
            if size > entry.size or entry.size - entry.position < min_overlap:
                break
            for other in block:
                if size - other.position < min_overlap:
                    break
                if other.group != entry.group:
                    yield min(entry.group, other.group), max(entry.group, other.group)


def compare_cells(
    batches: Iterable[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare each cell pair and yield the `root` and `links` of every matched set.

    `root` is the smallest set ID in the connected component, and `links` is the number of matching
    documents. Input rows must be sorted by `left`, `right` and `set_id`.
    """
    rows = []
    for _, members in groupby(_iter_members(batches), itemgetter(0, 1)):
        rows += _compare_members(list(members), least)
        if len(rows) >= OUTPUT_BATCH_ROWS:
            yield _to_record_batch(rows, "node", "root", "links")
            rows = []
    yield _to_record_batch(rows, "node", "root", "links")


def compute_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, using the first set as a reference.

    Only overlaps with the reference are computed directly. Every other set starts from those,
    subtracts the reference shingles it is missing, and adds one for each shingle where both sets
    differ from the reference. For near-duplicates, these deltas are much smaller than the sets.
    """
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    sizes = [len(shingles) for shingles in sets]
    # A shingle unique to one set cannot be in any intersection, so it gets no column.
    is_shared = frequencies[shingle_ids] > 1
    column_count = np.count_nonzero(frequencies > 1)
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = np.cumsum(frequencies > 1)[shingle_ids[is_shared]] - 1

    reference_overlaps = np.zeros(len(sets), np.int64)
    shared_deltas = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, column_count, DELTA_COLUMNS):
        membership = np.zeros(
            (len(sets), min(DELTA_COLUMNS, column_count - start)), bool
        )
        in_chunk = (columns >= start) & (columns < start + DELTA_COLUMNS)
        membership[rows[in_chunk], columns[in_chunk] - start] = True
        reference_overlaps += (membership & membership[0]).sum(axis=1)
        changed = membership != membership[0]
        deltas = changed[:, changed.any(axis=0)].astype(np.float32)
        shared_deltas += (deltas @ deltas.T).astype(np.int64)
    missing_counts = reference_overlaps[0] - reference_overlaps
    overlaps = reference_overlaps - missing_counts[:, None] + shared_deltas
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _compare_members(
    members: Sequence[CellMember], least: Fraction
) -> list[tuple[int, int, int]]:
    *scalar_columns, sets = zip(*members)
    left_cells, right_cells, cells, ids, copies = map(np.array, scalar_columns)
    overlaps = compute_pairwise_overlaps(sets)
    sizes = overlaps.diagonal()
    adjacency = least.denominator * overlaps >= least.numerator * (
        sizes[:, None] + sizes - overlaps
    )
    # Keep intra-cell links only when a cell is compared with itself, to avoid double counting.
    adjacency &= (
        ids[:, None] != ids
        if left_cells[0] == right_cells[0]
        else cells[:, None] != cells
    )
    has_match = adjacency.any(axis=1)
    return list(
        zip(
            ids[has_match],
            ids[_find_component_roots(adjacency)][has_match],
            (adjacency @ copies)[has_match],
        )
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots[next_roots]


def _iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[CellMember]:
    for batch in batches:
        scalar_columns = (batch[name].to_pylist() for name in CellMember._fields[:-1])
        values = batch["shingles"].values.to_numpy()
        sets = (
            values[start:end]
            for start, end in pairwise(batch["shingles"].offsets.to_pylist())
        )
        yield from map(CellMember, *scalar_columns, sets)


def _to_record_batch(rows: Iterable[Sequence[int]], *names: str) -> pa.RecordBatch:
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return pa.record_batch(list(columns), names=list(names))
