"""Detect credentials in text, using a trigram index to prefilter the documents for each rule."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform

from creditmart.llm import trigrams
from creditmart.llm.scratch import materialize
from creditmart.llm.spans import find_all, sort_spans, spans_when


class SecretRule(NamedTuple):
    """A rule that reports a `pattern` match as a secret of type `kind` if it also matches `confirm`."""

    kind: str
    pattern: str
    confirm: str = ""


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `text` and the secret `spans` (`kind`, `start`, `end`) for each row of `docs`.

    Spans are each rule's leftmost non-overlapping matches, sorted by start and then by rule order.
    Pass a prebuilt `index` of all trigrams to try new rules without reindexing. Rules with no
    required trigrams, such as the hexadecimal key rule, run on every document.

    Null and empty texts have no spans. Rows are verified independently, so duplicate IDs are
    allowed, and rows with a null ID are checked against all rules. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    queries = {rule.pattern: trigrams.trigram_query(rule.pattern) for rule in rules}
    queries = {
        pattern: query
        for pattern, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    doc_id = col("doc_id")
    scan_df = docs.select(
        "doc_id", "text", trigrams.get_block_id(doc_id).alias("block")
    )
    if queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            index = trigrams.build_index(docs, query_trigrams)
        # Materialize the index hits so Spark knows their size and broadcasts them only if small.
        scan_df = scan_df.join(
            materialize(trigrams.search_index(index, queries)), "block", "left"
        )

    def find_rule_spans(rule: SecretRule) -> Column:
        if rule.pattern not in queries:
            return _find_confirmed_spans(rule)
        is_candidate = trigrams.is_in_bitmap(doc_id, col("hits")[rule.pattern])
        return spans_when(doc_id.isNull() | is_candidate, _find_confirmed_spans(rule))

    return scan_df.select(
        "doc_id", "text", sort_spans(list(map(find_rule_spans, rules))).alias("spans")
    )


def _find_confirmed_spans(rule: SecretRule) -> Column:
    matches = find_all(col("text"), rule.pattern)
    return transform(
        F.filter(matches, lambda match: match["text"].rlike(rule.confirm)),
        lambda match: struct(
            lit(rule.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )
