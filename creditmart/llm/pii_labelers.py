"""PII candidate span extraction and labeling functions for weak supervision.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers are assumed to be noisy.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from creditmart.llm.arrays import let
from creditmart.llm.spans import find_all, sort_spans, spans_when

Test = Callable[[Column], Column]

# Gazetteers: common given names and surnames, email providers, country calling codes, major card
# scheme prefixes, IBAN country codes and street suffixes.
GIVEN_NAMES = (
    "ahmed alice ana andreas anna antonio bob carlos carmen charles daniel david elizabeth emily "
    "emma hans james jane javier jean jennifer jessica john jose joseph juan julia karen klaus "
    "laura linda lisa lucas maria marie mark mary michael mohammed nicolas patricia paul peter "
    "pierre richard robert sarah sophie stefan susan thomas ursula wei william"
).split()
SURNAMES = (
    "anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia gonzalez "
    "jackson johnson jones khan kim lee lopez martin martinez meyer miller moore müller nguyen "
    "patel perez petit rodriguez sanchez schmidt schneider singh smith taylor wagner wang weber "
    "williams wilson"
).split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud live mail orange outlook proton web yahoo".split()
)
CALLING_CODES = "1 7 20 27 3 4 5 6 81 82 84 86 9".split()
CARD_SCHEMES = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)

# Context words indicating that the following number or name is not PII.
NON_PII_CUES = (
    "build invoice isbn model order part ref release serial sku tracking version"
)

NUMBER_BOUNDARY_PATTERN = r"(?<![0-9A-Za-z+.-])"
AREA_CODE_PATTERN = r"(?:\([0-9]{3}\)|[0-9]{3})"
EMAIL_LOCAL_CHAR_PATTERN = r"[A-Za-z0-9._%+-]"


class EntityType(NamedTuple):
    """Matching and labeling rules for one PII entity type.

    `hint` is a prefilter regex: only texts that match it are searched for `pattern`. `well_formed`
    validates the format of a match, `gazetteer` votes on it, and `cues` lists context words that
    often precede it. If `certain` is set, every well-formed match is reported regardless of votes.
    """

    name: str
    hint: str
    pattern: str
    well_formed: Test | None
    gazetteer: Test | None
    cues: str
    certain: bool = False


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _starts_with(prefixes: Sequence[str], before: str = "^") -> Test:
    return lambda text: text.rlike(f"(?i){before}(?:{'|'.join(prefixes)})")


def _make_positive_labeler(predicate: Test) -> Test:
    """Return a labeler that votes 1 if `predicate` is true and abstains otherwise."""
    return lambda text: predicate(text).cast("int")


def _make_negative_labeler(predicate: Test) -> Test:
    """Return a labeler that votes -1 if `predicate` is false and abstains otherwise.

    Use this for checks that pass by chance too often to count as positive evidence.
    """
    return lambda text: predicate(text).cast("int") - 1


def _make_binary_labeler(predicate: Test) -> Test:
    """Return a labeler that votes 1 if `predicate` is true and -1 otherwise."""
    return lambda text: when(predicate(text), 1).otherwise(-1)


def _is_ip_address(text: Column) -> Column:
    return forall(split(text, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_public_address(text: Column) -> Column:
    return ~text.rlike(
        r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255)\."
    )


def _is_card_number(text: Column) -> Column:
    """Check that `text` has 14 to 19 digits and a valid Luhn checksum."""
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        regexp_extract_all(reverse(text), lit("[0-9]"), 0),
        lambda d, i: when(i % 2 == 1, doubled_digit_sums[d.cast("int")]).otherwise(
            d.cast("int")
        ),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(text)).between(14, 19) & (checksum % 10 == 0)


def _is_iban(text: Column) -> Column:
    """Validate the IBAN mod-97 checksum, moving the first four characters to the end."""
    rearranged = regexp_replace(text, "^(.{4})(.*)", "$2$1")
    values = transform(
        regexp_extract_all(rearranged, lit("[A-Z0-9]"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return remainder == 1


def _is_known_name(text: Column) -> Column:
    given_name, surname = (
        lower(substring_index(text, " ", index)) for index in (1, -1)
    )
    return given_name.isin(GIVEN_NAMES) | surname.isin(SURNAMES)


# Possessive quantifiers and leading lookarounds keep every search linear in the text length.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR_PATTERN})){EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: lit(True),
        _make_positive_labeler(_starts_with(MAIL_PROVIDERS, before="@")),
        "contact e-mail email mail mailto write",
        certain=True,
    ),
    EntityType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        _make_negative_labeler(_is_public_address),
        "address client host ip login",
        certain=True,
    ),
    EntityType(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card_number,
        _make_negative_labeler(_starts_with(CARD_SCHEMES)),
        "amex card credit debit mastercard visa",
        certain=True,
    ),
    EntityType(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: length(_extract_digits(text)).between(10, 15),
        _make_negative_labeler(_starts_with(CALLING_CODES, before=r"^\+")),
        "call fax mobile phone tel telephone",
        certain=True,
    ),
    EntityType(
        "local_phone",
        "[0-9]",
        rf"(?=[(0-9]){NUMBER_BOUNDARY_PATTERN}(?<![0-9] ){AREA_CODE_PATTERN}[ .-][0-9]{{3}}[ .-][0-9]{{4}}\b",
        lambda text: _extract_digits(text).rlike("^[2-9][0-9]{2}[2-9]"),
        None,
        "call fax mobile phone tel telephone",
    ),
    EntityType(
        "ssn",
        "[0-9]",
        rf"(?=[0-9]){NUMBER_BOUNDARY_PATTERN}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}\b",
        lambda text: ~text.rlike("^(?:000|666|9)|-00-|-0000"),
        None,
        "security social ssn",
    ),
    EntityType(
        "iban",
        "[0-9]",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        _make_negative_labeler(_starts_with(IBAN_COUNTRIES)),
        "account bank iban transfer",
    ),
    EntityType(
        "street_address",
        "[0-9]",
        rf"(?=[0-9]){NUMBER_BOUNDARY_PATTERN}[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{2,3}}",
        None,
        _make_binary_labeler(
            lambda text: arrays_overlap(split(text, " "), lit(STREET_WORDS))
        ),
        "address deliver live lives resides ship",
    ),
    EntityType(
        "name",
        " ",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        None,
        _make_binary_labeler(_is_known_name),
        "contact customer dear dr frau herr mme mr mrs ms name patient prof señor signed",
    ),
)

LABELERS = (
    "format_regex",
    "placeholder_regex",
    "gazetteer",
    "cue_context",
    "glued_context",
)

# Span features used by the final classifier in addition to the entity type and votes.
SHAPE_FEATURES = {
    "has_separators": ("text", r"[0-9][ ().-]+[0-9]"),
    "is_long": ("text", r"^.{20}"),
    "has_short_word": ("text", r"\b\p{L}{1,2}\b"),
    "follows_colon": ("before", r"[:=] *\z"),
    "opens_sentence": ("before", r"(?:^|[.!?\n]) *\z"),
    "ends_phrase": ("after", r"^(?:[,.;\n]|\z)"),
}


def find_candidate_spans(text: Column) -> Column:
    """Return candidate spans sorted by start, each with `kind`, `certain`, `votes` and `shape`."""
    hints = sorted({entity_type.hint for entity_type in ENTITY_TYPES})

    def find_entity_spans(entity_type: EntityType, hint_flags: Column) -> Column:
        spans = transform(
            find_all(text, entity_type.pattern),
            lambda match: _build_candidate_span(entity_type, match),
        )
        return spans_when(hint_flags[hints.index(entity_type.hint)], spans)

    return let(
        array(*(text.rlike(hint) for hint in hints)),
        lambda hint_flags: sort_spans(
            [find_entity_spans(entity_type, hint_flags) for entity_type in ENTITY_TYPES]
        ),
    )


def _build_candidate_span(entity_type: EntityType, match: Column) -> Column:
    votes = _apply_labelers(entity_type, match)
    return struct(
        lit(entity_type.name).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        (votes["format_regex"] == 1 if entity_type.certain else lit(False)).alias(
            "certain"
        ),
        array(*(votes[labeler] for labeler in LABELERS)).alias("votes"),
        array(
            *(
                match[field].rlike(pattern).cast("int")
                for field, pattern in SHAPE_FEATURES.values()
            )
        ).alias("shape"),
    )


def _apply_labelers(entity_type: EntityType, match: Column) -> dict[str, Column]:
    text = match["text"]
    before = match["before"]
    after = match["after"]

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(
            rf"(?i)\b(?:{'|'.join(cues.split())})\b\W*(?:\w+\W+){{0,2}}\z"
        )

    is_placeholder = _extract_digits(text).rlike(r"([0-9])\1{6}|1234567") | text.rlike(
        r"(?i)^(?:admin|info|no-?reply|support)@"
    )
    is_inside_token = before.rlike(r"[\w/#]\z") | after.rlike(r"^(?:[\w/]|\.[0-9])")
    return {
        "format_regex": (
            _make_binary_labeler(entity_type.well_formed)(text)
            if entity_type.well_formed
            else lit(0)
        ),
        "placeholder_regex": -is_placeholder.cast("int"),
        "gazetteer": entity_type.gazetteer(text) if entity_type.gazetteer else lit(0),
        "cue_context": has_preceding_cue(entity_type.cues).cast("int")
        - has_preceding_cue(NON_PII_CUES).cast("int"),
        "glued_context": -is_inside_token.cast("int"),
    }
