"""Chat template formatting, escaping and parsing.

A turn is formatted as `<|role|>`, a newline, its text, `</s>` and a newline. Control strings in
roles and texts are escaped by inserting a backslash after their first character, even if already
escaped. This prevents text from injecting a turn, and removing one backslash restores the original.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    zip_with,
)

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# The template's own markers, and the instruction markers that many tokenizers reserve.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")

TURN_PATTERN = (
    f"(?s){re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_CLOSE)}(.*?){re.escape(TURN_END)}"
)


def escape(text: Column) -> Column:
    """Escape all control strings in `text`."""
    return regexp_replace(text, _build_control_prefix_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text by reversing `escape`."""
    return regexp_replace(
        text, "(" + _build_control_prefix_pattern(r"\\++") + r")\\", "$1"
    )


def format_turn_header(role: Column) -> Column:
    """Format the role header that precedes a turn's text."""
    return concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into the unescaped `role` and `text` of each turn."""
    return zip_with(
        regexp_extract_all(text, lit(TURN_PATTERN), 1),
        regexp_extract_all(text, lit(TURN_PATTERN), 2),
        lambda role, content: struct(
            unescape(role).alias("role"), unescape(content).alias("text")
        ),
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each of the `loss_spans`."""
    return transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _build_control_prefix_pattern(backslashes: str) -> str:
    """Build a regex for a control string's first character, if `backslashes` precede the rest."""
    return "|".join(
        f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
