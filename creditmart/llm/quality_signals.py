"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from creditmart.llm.words import Words, index_parts, map_texts, split_words

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside 8-word phrases that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_stutters": "words that equal the word before",
    "n_capitals": "upper-case letters",
    "n_exclamations": "exclamation marks",
    "n_digits": "decimal digits",
}

CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": r"!",
    "n_digits": r"\p{Nd}",
}

# Build 8-grams by prefix doubling: combine adjacent 1-grams, then 2-grams, then 4-grams.
HALF_WIDTHS = (1, 2, 4)
PHRASE_WORDS = 8


def text_signals(text: Column) -> Column:
    """Compute the `SIGNALS` as a struct column. All counts are 0 for null text."""
    return map_texts(
        _compute_signal_counts, text, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_signal_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = index_parts(pc.split_pattern(texts, "\n"))
    is_duplicate = np.ones(len(lines.ids), bool)
    is_duplicate[np.unique(lines.row_ids(), return_index=True)[1]] = False
    counts = {
        "n_words": words.per_row(),
        "word_chars": words.per_row(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_dup_lines": lines.per_row(is_duplicate),
        "n_repeat_words": words.per_row(_in_repeated_phrase(words)),
        "n_lines": lines.per_row(),
        "n_stutters": words.per_row(np.diff(words.row_ids(), prepend=-1) == 0),
    }
    for name, pattern in CHARACTER_CLASSES.items():
        counts[name] = pc.count_substring_regex(texts, pattern).cast(pa.int64())
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], list(SIGNALS))


def _in_repeated_phrase(words: Words) -> np.ndarray:
    """Return a mask of words in repeated phrases. An n-gram can only repeat if both halves do."""
    ngram_ids = _encode_repeated_keys(words.row_ids())
    for width in HALF_WIDTHS:
        left = ngram_ids[:-width]
        right = ngram_ids[width:]
        candidates = np.flatnonzero((left >= 0) & (right >= 0))
        ngram_ids = np.full(len(left), -1)
        ngram_ids[candidates] = _encode_repeated_keys(
            left[candidates] * len(words.ids) + right[candidates]
        )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[np.flatnonzero(ngram_ids >= 0)[:, None] + np.arange(PHRASE_WORDS)] = (
        True
    )
    return is_repeated


def _encode_repeated_keys(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode `keys`, using -1 for keys that occur only once."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return np.where(np.bincount(codes)[codes] > 1, codes, -1)
