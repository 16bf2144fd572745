"""Detect licence notices with an exact containment join between text blocks and templates.

A block matches a template when it contains enough of the template's distinct words. With words
sorted by ascending frequency, a matching pair must share a word in the prefixes of both sets (Xiao
et al., 2008), so only prefix words are used as join keys. Uses only built-in Spark functions.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from creditmart.llm.arrays import indices, let
from creditmart.llm.scratch import materialize
from creditmart.llm.spans import spans_when

THRESHOLD = 0.85

# Anything but ASCII controls, spaces and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or where a line ends a sentence, so wrapped notices are not split.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

TEMPLATE_RECORDS_SCHEMA = (
    "array<struct<template int, label string, wanted array<int>, needed int>>"
)


class LicenseNotice(NamedTuple):
    """A notice `text` and the licence `label` it identifies."""

    label: str
    text: str


# Phrases that match wherever their words appear consecutively.
PHRASES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license"),
    LicenseNotice("reserved", "all rights reserved"),
)

# Common short statements and the opening sentences of the standard notices.
TEMPLATES = (
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseNotice(
        "cc-by", "This work is licensed under a Creative Commons Attribution License"
    ),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 Public Domain Dedication"),
    LicenseNotice("gpl", "licensed under the GNU General Public License"),
    LicenseNotice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("mit", "under the MIT License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseNotice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseNotice("reserved", "All rights reserved"),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Sequence[LicenseNotice] = PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `mentions` and `matches` for each row of `docs`.

    `matches` lists each `block` (zero-based) that contains at least a `threshold` fraction of the
    distinct words of a `template`, with its `label` and `containment` score. `mentions` lists the
    zero-based `word` offset and `label` of each occurrence of one of the `phrases`. Case and
    punctuation are ignored.

    Null and empty texts have no words. Rows are scanned independently, regardless of id. Other
    columns are ignored, and empty input returns an empty result.
    """
    if (
        not 0 < threshold <= 1
        or not templates
        or not all(map(_tokenize_notice, (*templates, *phrases)))
    ):
        raise ValueError(
            "the threshold must lie in (0, 1], and notices must have words"
        )
    vocabulary = sorted(
        {word for notice in (*templates, *phrases) for word in _tokenize_notice(notice)}
    )
    scanned = materialize(_scan_documents(docs, vocabulary, phrases))
    blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))

    # Collect one count per vocabulary word; other words cannot contribute to an overlap.
    word_counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    words_by_frequency = sorted(vocabulary, key=lambda word: word_counts.get(word, 0))
    match = struct("block", "template", "label", "containment")
    matches = (
        _containment_join(blocks, templates, words_by_frequency, threshold)
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("matches", array()).alias("matches")
    )


def _tokenize_notice(notice: LicenseNotice) -> list[str]:
    return re.findall(WORD_PATTERN, notice.text.lower())


def _tokenize_column(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _scan_documents(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Sequence[LicenseNotice]
) -> DataFrame:
    """Extract word counts, mentions and each block's `vocabulary` words in a single pass."""

    def summarize_block(words: Column) -> Column:
        vocab_words = array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        )
        return struct(F.size(words).alias("size"), vocab_words.alias("words"))

    text = coalesce("text", lit(""))
    blocks = transform(
        split(text, BLOCK_END_PATTERN),
        lambda block: let(_tokenize_column(block), summarize_block),
    )
    n_words = aggregate(
        "blocks.size", lit(0).cast("long"), lambda acc, size: acc + size
    )
    mentions = let(
        flatten("blocks.words"),
        lambda doc_words: _find_mentions(text, doc_words, phrases),
    )
    return docs.select("doc_id", "text", blocks.alias("blocks")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        n_words.alias("n_words"),
        mentions.alias("mentions"),
        col("blocks.words").alias("blocks"),
    )


def _find_mentions(
    text: Column, doc_words: Column, phrases: Sequence[LicenseNotice]
) -> Column:
    """Locate `phrases`, rescanning the text only if `doc_words` contains all of a phrase's words."""

    def find_occurrences(phrase: LicenseNotice, words: Column) -> Column:
        phrase_words = _tokenize_notice(phrase)
        starts = F.filter(
            indices(words),
            lambda pos: F.slice(words, pos + 1, len(phrase_words)) == lit(phrase_words),
        )
        label = lit(phrase.label).alias("label")
        return transform(
            starts, lambda pos: struct(pos.cast("long").alias("word"), label)
        )

    def match_phrase(phrase: LicenseNotice) -> Column:
        has_all_words = (
            F.size(array_except(lit(_tokenize_notice(phrase)), doc_words)) == 0
        )
        return spans_when(
            has_all_words,
            let(_tokenize_column(text), lambda words: find_occurrences(phrase, words)),
        )

    empty_mentions = array().cast("array<struct<word long, label string>>")
    return sort_array(concat(empty_mentions, *map(match_phrase, phrases)))


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseNotice],
    words_by_frequency: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return one row per (block, template) pair that meets the containment `threshold`."""
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, start=1)}
    records, prefix_words = [], set()
    for template_id, notice in enumerate(templates):
        words = sorted(set(_tokenize_notice(notice)), key=word_ranks.get)
        required_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10_000) * len(words)
        )
        template_ranks = [word_ranks[word] for word in words]
        records.append(
            dict(
                template=template_id,
                label=notice.label,
                wanted=template_ranks,
                needed=required_overlap,
            )
        )
        prefix_words.update(words[: len(words) - required_overlap + 1])
    prefixes = (
        blocks.sparkSession.range(1)
        .select(inline(from_json(lit(json.dumps(records)), TEMPLATE_RECORDS_SCHEMA)))
        .withColumn(
            "rank", explode(F.slice("wanted", 1, F.size("wanted") - col("needed") + 1))
        )
    )
    min_overlap = min(record["needed"] for record in records)

    ranks = transform(
        "words", lambda w: array_position(lit(words_by_frequency), w).cast("int")
    )
    size = F.size("ranks")
    shared_ranks = array_intersect("ranks", "wanted")
    return (
        blocks.filter(F.size("words") >= min_overlap)
        .filter(exists("words", lambda word: word.isin(sorted(prefix_words))))
        .select("row", "block", sort_array(ranks).alias("ranks"))
        .select(
            "*",
            posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias("at", "rank"),
        )
        # Templates do not scale with the data, so their prefixes are small enough to broadcast.
        .join(broadcast(prefixes), "rank")
        # Length and positional filters: enough words must remain from the first shared word on.
        .filter((size >= col("needed")) & (size - col("at") >= col("needed")))
        # Verify each pair only at its first shared word to avoid a deduplication step.
        .filter(
            (array_min(shared_ranks) == col("rank"))
            & (F.size(shared_ranks) >= col("needed"))
        )
        .withColumn("containment", F.size(shared_ranks) / F.size("wanted"))
    )
