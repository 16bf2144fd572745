"""Vectorised tokenisation of text batches into flat arrays, for use inside Arrow tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded tokens in text order, each with a `vocabulary` index and a row index."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    row_count: int

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the tokens in each row, or sum their `weights` if given."""
        return np.bincount(self.rows, weights, self.row_count).astype(np.int64)

    def bounds(self) -> np.ndarray:
        """Return row offsets, where row `r` spans tokens `bounds[r]:bounds[r + 1]`."""
        return np.searchsorted(self.rows, np.arange(self.row_count + 1))

    def row_ids(self) -> np.ndarray:
        """Encode each token's (row, vocabulary index) pair as a single integer key."""
        return self.rows * len(self.vocabulary) + self.ids

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]


def split_words(texts: pa.Array) -> Words:
    """Tokenise `texts` on ASCII whitespace."""
    return index_parts(pc.ascii_split_whitespace(texts))


def index_parts(token_lists: pa.ListArray) -> Words:
    """Dictionary-encode `token_lists`, dropping empty and whitespace-only tokens."""
    tokens = token_lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(tokens, ""), pc.ascii_is_space(tokens))
    encoded = tokens.dictionary_encode().filter(is_non_blank)
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_blank).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices, len(token_lists)
    )


def window_hashes(hashes: np.ndarray, max_width: int) -> dict[int, np.ndarray]:
    """Compute the n-gram hash at each start position, for every width up to `max_width`."""
    ngram_hashes = {1: hashes}
    for width in range(1, max_width):
        prefixes = ngram_hashes[width][:-1]
        ngram_hashes[width + 1] = (
            prefixes ^ (prefixes >> 29)
        ) * HASH_MULTIPLIER + hashes[width:]
    return ngram_hashes


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch whole texts into slices of about `slice_bytes` to limit per-task memory usage."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // slice_bytes
    )
    offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(offsets))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to the `text` column in batches, using an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as the replacement character.
    """

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].fill_null("") for batch_slice in text_slices(texts)
        )
        return pa.concat_arrays([func(batch) for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(make_valid_utf8(text))
