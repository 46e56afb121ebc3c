"""Detect personal data (PII) in text using built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator filters them, and context keywords adjust their scores. The
patterns never backtrack or recurse over a long run of characters, so matching takes linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fareline.functions.arrays import let
from fareline.llm.spans import find_match_spans, with_text_slicer
from fareline.llm.texts import text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.3
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<start: INT, rank: INT, end: INT, kind: STRING, score: DOUBLE>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of ``pattern`` that passes ``valid`` gets the base ``score``, which is raised by a nearby keyword from
    ``cues`` and lowered by one from ``doubts``. If ``certain`` is set, matches are reported regardless of score.
    Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    valid: Callable[[Column], Column] | None = None
    cues: tuple[str, ...] = ()
    doubts: tuple[str, ...] = ()
    certain: bool = False
    needs: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check that a value has 12 to 19 digits and a valid Luhn checksum."""

    def validate_checksum(digits: Column) -> Column:
        terms = transform(
            split(reverse(digits), ""),
            lambda digit, index: digit.cast("int") * (1 + index % 2),
        )
        checksum = aggregate(
            terms,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), validate_checksum)


def passes_mod_97(value: Column) -> Column:
    """Check the length and mod-97 checksum of an IBAN made up of uppercase letters, digits and spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char <= "9", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    compact = replace(value, lit(" "))
    rotated = split(regexp_replace(compact, "^(.{4})(.*)$", "$2$1"), "")
    return length(compact).between(15, 34) & (
        aggregate(rotated, lit(0), update_remainder) == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("(?=::)"))
    has_dangling_colon = value.rlike("^:[^:]|[^:]:$")
    return ~has_dangling_colon & (
        ((n_double_colons == 0) & (n_groups == 8))
        | ((n_double_colons == 1) & n_groups.between(2, 7))
    )


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NETWORK_CONTEXT_WORDS = (
    "ip",
    "ipv4",
    "ipv6",
    "address",
    "host",
    "client",
    "server",
    "login",
)
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "cvv",
    "karte",
    "carte",
    "tarjeta",
)
_REFERENCE_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku", "part")

# Countries whose IBANs end in a full group of four, keyed by the number of groups after the check digits.
# The group count is the only way to distinguish the last group from a following word, such as BIC or EUR.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_ACCOUNT_PATTERNS = (
    "[A-Z0-9]{11,30}",
    *(
        f"(?<=(?:{countries})..)(?: [A-Z0-9]{{4}}){{{groups}}}"
        for groups, countries in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    ),
    "(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        cues=("email", "e-mail", "mailto", "contact", "write", "courriel", "correo"),
        doubts=("ssh", "scp", "clone"),
        certain=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _has_valid_octets,
        _NETWORK_CONTEXT_WORDS,
        ("version", "release", "build", "section"),
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?+[0-9]){11,}+",
        0.65,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        lambda value: length(_extract_digits(value)).between(9, 15),
        _PHONE_CONTEXT_WORDS,
        certain=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_ACCOUNT_PATTERNS)})(?!\w)",
        0.8,
        passes_mod_97,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # A card number followed by its expiry date or security code fails the Luhn check when matched as one number.
    Recognizer(
        "leading_card",
        r"[2-6](?<![0-9].|[0-9][ -].)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?= [0-9])",
        0.3,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        ("ssn", "social security", "taxpayer"),
        _REFERENCE_WORDS,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        0.3,
        cues=_PHONE_CONTEXT_WORDS,
        doubts=_REFERENCE_WORDS,
        needs="-",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        0.55,
        _is_ipv6,
        _NETWORK_CONTEXT_WORDS,
        needs=":",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start``, ``end`` and ``score`` (0 to 1) of each finding.

    Findings are sorted by start offset, then by recognizer order; findings of different kinds may overlap.
    Use :func:`fareline.llm.spans.redact` to remove them from the text. Null or empty text has no findings. Each row
    is scanned in full and independently, so duplicate rows and nulls in other columns do not affect the result.
    """

    def detect_spans(text: Column) -> Column:
        span_arrays = [
            _recognize(text, recognizer, rank, min_score)
            for rank, recognizer in enumerate(recognizers)
        ]
        return transform(
            sort_array(concat(*span_arrays)),
            lambda span: struct(
                *(
                    span[field].alias(field)
                    for field in ("kind", "start", "end", "score")
                )
            ),
        )

    return docs.withColumn(
        "personal_data", let(text_or_empty(text_column), detect_spans)
    )


def _recognize(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    def score_match(
        slice_text: Callable[[Column, Column], Column], match: Column
    ) -> Column:
        start, end = match["start"], match["end"]
        before = slice_text(greatest(start - CONTEXT_CHARACTERS, lit(0)), start)
        after = slice_text(end, end + CONTEXT_CHARACTERS)
        score = let(
            concat_ws(" ", before, after),
            lambda context: recognizer.score
            + CONTEXT_BONUS * _keyword_indicator(context, recognizer.cues)
            - NEGATIVE_CONTEXT_PENALTY * _keyword_indicator(context, recognizer.doubts),
        )
        score = F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)
        return struct(start, lit(rank), end, lit(recognizer.kind), score)

    def score_matches(valid_matches: Column) -> Column:
        spans = with_text_slicer(
            text,
            lambda slice_text: transform(
                valid_matches, lambda match: score_match(slice_text, match)
            ),
        )
        return when(size(valid_matches) > 0, spans.cast(_SPANS_SCHEMA))

    candidates = when(
        text.contains(recognizer.needs), find_match_spans(text, recognizer.pattern)
    )
    if recognizer.valid:
        candidates = F.filter(
            candidates, lambda match: recognizer.valid(match["value"])
        )
    spans = coalesce(let(candidates, score_matches), array().cast(_SPANS_SCHEMA))
    return (
        spans
        if recognizer.certain
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if ``context`` contains any keyword as a whole word, ignoring case, and 0 otherwise."""
    if not keywords:
        return lit(0)
    return context.rlike(rf"(?iuU)\b(?:{'|'.join(map(re.escape, keywords))})\b").cast(
        "int"
    )
