"""Convert texts to sets of hashed word shingles."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from creditmart.llm.words import map_texts, split_words, window_hashes


def shingle_set(text: Column, width: int, share: float = 1.0) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `digest` and `shingles` (64-bit hashes).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width`
    words has one shingle, and one without words has none. If `share` is below 1, `shingles` is
    sampled to that fraction of the hash range; `size` and `digest` still describe the full set.
    """
    highest = np.uint64(min(int(share * 2**64), 2**64 - 1))
    return_schema = "size long, digest binary, shingles array<long>"
    return map_texts(
        partial(_shingle_sets, width=width, highest=highest), text, return_schema
    )


def _shingle_sets(texts: pa.Array, width: int, highest: np.uint64) -> pa.StructArray:
    words = split_words(pc.ascii_lower(texts))
    hashes_by_width = window_hashes(words.hashes(), width)
    sizes, digests, sampled_shingles = [], [], []
    for start, end in pairwise(words.bounds().tolist()):
        effective_width = max(min(width, end - start), 1)
        hashes = np.sort(
            hashes_by_width[effective_width][start : end - effective_width + 1]
        )
        distinct = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        sizes.append(len(distinct))
        digests.append(xxhash.xxh3_128_digest(distinct.tobytes()))
        sampled_shingles.append(
            distinct[: distinct.searchsorted(highest, "right")].view(np.int64)
        )
    fields = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
    fields.append(pa.array(sampled_shingles, pa.list_(pa.int64())))
    return pa.StructArray.from_arrays(fields, ["size", "digest", "shingles"])
