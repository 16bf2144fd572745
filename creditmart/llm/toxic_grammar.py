"""A weighted grammar that detects insults and threats, allowing for negation and reported speech.

Tokens are mapped to word classes, and each clause runs through a cascade of five transducers. The
first two propose a *mark* on an insult or on an intended act of violence. The third accepts paths
with exactly one mark and checks for a target. The last two down-weight negated or reported marks.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

from creditmart.llm.transducers import Transducer, compose, strength_to_cost, tabulate

# English words of each class. Insults in other languages are learned from labels.
INSULTS = (
    "asshole bastard bitch coward cretin disgusting dumb dumbass fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid subhuman vermin worthless"
).split()
WORD_CLASSES = {
    "violence": "beat burn destroy hang hurt kill lynch murder punch shoot stab strangle torture",
    "intent": "deserve deserves going gonna i'll shall should want we'll will",
    "target": "he he's her him she she's them they they're u you you're your yourself yourselves",
    "negator": "ain't aren't didn't doesn't don't isn't never no nobody not wasn't wouldn't",
    "reporter": "alleged called calls claimed claims quoted reported said says told writes wrote",
    "pause": ", : but",
    "quote": '" “ ” „ « »',
}
CLASSES_BY_WORD = {
    word: (name,) for name, words in WORD_CLASSES.items() for word in words.split()
}
CLASSES_BY_WORD["won't"] = ("intent", "negator")
HEDGE_WORDS = {
    word
    for word, names in CLASSES_BY_WORD.items()
    if {"negator", "reporter", "quote"} & {*names}
}
ALPHABET = ("word", "insult", *WORD_CLASSES)

# Strength multipliers for untargeted, negated and reported marks.
UNAIMED, NEGATED, REPORTED = 0.4, 0.1, 0.25
NEGATION_WINDOW = 3

WORD = r"[^\W_]+(?:'[^\W_]+)?"
TOKEN = re.compile(rf'{WORD}|[,:"“”„«»]')
CLAUSE_END = re.compile(r"[.!?;\n]+[\"”»]?")
QUOTATION = re.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»')

# Wildcard suffix: a term that ends with it matches every word with that prefix.
STEM = "*"
STEM_LENGTHS = range(3, 9)
MARK = "!"


def build_insult_transducer() -> Transducer:
    """Build a transducer that optionally marks each insult."""

    def arcs(state: None, symbol: str):
        yield state, symbol, 0.0
        if symbol == "insult":
            yield state, f"insult{MARK}", 0.0

    return Transducer(None, arcs)


def build_threat_transducer() -> Transducer:
    """Build a transducer that optionally marks violence after an intent word or as an opening command."""

    def arcs(state: str, symbol: str):
        has_intent = symbol == "intent" or state == "intent" and symbol != "pause"
        yield "intent" if has_intent else "neutral", symbol, 0.0
        if symbol == "violence" and state != "neutral":
            yield "neutral", (
                f"threat{MARK}" if state == "intent" else f"incitement{MARK}"
            ), 0.0

    return Transducer("opening", arcs)


def build_target_transducer() -> Transducer:
    """Build a transducer that accepts exactly one mark, at full strength only if there is a target."""

    def arcs(state: tuple, symbol: str):
        mark, has_target = state
        if not symbol.endswith(MARK):
            yield (mark, has_target or symbol == "target"), symbol, 0.0
        elif mark is None:
            yield (symbol, has_target), symbol, 0.0

    def final_cost(state: tuple) -> float:
        mark, has_target = state
        if mark and has_target:
            return 0.0
        # Reject violence without a target as figurative, e.g. "kill the process" or "burn calories".
        return strength_to_cost(UNAIMED) if mark == f"insult{MARK}" else math.inf

    return Transducer((None, False), arcs, final_cost)


def build_negation_transducer() -> Transducer:
    """Build a transducer that down-weights a mark shortly after a negator, unless a pause intervenes."""

    def arcs(window: int, symbol: str):
        next_window = {"negator": NEGATION_WINDOW, "pause": 0}.get(
            symbol, max(window - 1, 0)
        )
        if window and symbol.endswith(MARK):
            yield next_window, f"negated {symbol}", strength_to_cost(NEGATED)
        else:
            yield next_window, symbol, 0.0

    return Transducer(0, arcs)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights a mark after a reporting verb or inside quotes."""

    def arcs(state: tuple, symbol: str):
        is_reported = state[0] or symbol == "reporter"
        in_quote = state[1] != (symbol == "quote")
        if (is_reported or in_quote) and symbol.endswith(MARK):
            yield (is_reported, in_quote), f"reported {symbol}", strength_to_cost(
                REPORTED
            )
        else:
            yield (is_reported, in_quote), symbol, 0.0

    return Transducer((False, False), arcs)


class Clause(NamedTuple):
    """A matched clause: its code point offsets and the `pattern` and `strength` of its best path."""

    start: int
    end: int
    pattern: str
    strength: float


class Grammar:
    """A clause matcher built from the transducer cascade and a `lexicon` of insult strengths."""

    def __init__(self, lexicon: Mapping[str, float]):
        cascade = compose(
            build_insult_transducer(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        )
        self._table = tabulate(cascade, ALPHABET)
        self._lexicon = dict(lexicon)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*lexicon, *WORD_CLASSES["violence"].split()):
            self._triggers.add_word(term.removesuffix(STEM))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the matched clauses of `text`.

        Clauses without an insult or violence term have no accepting path, so they are skipped.
        """
        normalized = normalize_text(text)
        hits = [
            end_index
            for end_index, length in self._triggers.iter(normalized)
            if end_index < length or not normalized[end_index - length].isalnum()
        ]
        if not hits:
            return
        bounds = [
            0,
            *(match.end() for match in CLAUSE_END.finditer(normalized)),
            len(normalized),
        ]
        quote_bounds = [
            offset
            for q in QUOTATION.finditer(normalized)
            for offset in (q.start() + 1, q.end())
        ]
        for bound_index in sorted({bisect_right(bounds, hit) for hit in hits}):
            start = bounds[bound_index - 1]
            end = bounds[bound_index]
            # Prepend an opening quote if the clause starts inside a quotation.
            quote_prefix = '"' * (bisect_right(quote_bounds, start) % 2)
            cost, mark = self._best_path(quote_prefix + normalized[start:end])
            if cost < math.inf:
                yield Clause(start, end, mark.removesuffix(MARK), math.exp(-cost))

    def _best_path(self, clause: str) -> tuple[float, str]:
        """Return the cost and mark of the lowest-cost path, using the Viterbi algorithm."""
        best_paths = {0: (0.0, "")}
        for symbol, word_cost in self._symbols(clause):
            next_paths = {}
            for state, (cost, mark) in best_paths.items():
                for next_state, output, arc_cost in self._table.arcs[state][symbol]:
                    is_mark = output.endswith(MARK)
                    path = (
                        cost + arc_cost + word_cost * is_mark,
                        output if is_mark else mark,
                    )
                    next_paths[next_state] = min(path, next_paths.get(next_state, path))
            best_paths = next_paths
        return min(
            (cost + self._table.final[state], mark)
            for state, (cost, mark) in best_paths.items()
        )

    def _symbols(self, clause: str) -> Iterator[tuple[str, float]]:
        for token in TOKEN.findall(clause):
            if token in CLASSES_BY_WORD:
                yield from ((symbol, 0.0) for symbol in CLASSES_BY_WORD[token])
            elif strength := max(
                self._lexicon.get(term, 0) for term in get_lookup_terms(token)
            ):
                yield "insult", strength_to_cost(strength)
            else:
                yield "word", 0.0


def normalize_text(text: str) -> str:
    """Lowercase `text` and normalize apostrophes, preserving character offsets."""
    return text.replace("İ", "I").replace("’", "'").lower()


def count_unhedged_terms(text: str) -> Counter[str]:
    """Count the clauses that contain each term that could be a full-strength insult.

    Negated, reported and quoted clauses are excluded, and duplicate clauses count once.
    """
    clauses = map(
        TOKEN.findall, set(CLAUSE_END.split(QUOTATION.sub(" ", normalize_text(text))))
    )
    term_counts = Counter()
    for words in filter(HEDGE_WORDS.isdisjoint, clauses):
        term_counts.update(
            set().union(
                *(
                    get_lookup_terms(word)
                    for word in words
                    if word not in CLASSES_BY_WORD
                )
            )
        )
    return term_counts


@lru_cache(1 << 14)
def get_lookup_terms(word: str) -> tuple[str, ...]:
    """Return the lexicon keys that can match `word`: the word itself and its wildcard prefixes."""
    return word, *(
        word[:length] + STEM for length in STEM_LENGTHS if length <= len(word)
    )
