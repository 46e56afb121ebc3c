"""Tests for PII detection, using plain regexes as the reference. All addresses and numbers are synthetic test data."""

import random
import re

from pyspark.sql.functions import col

from fareline.llm import queries
from fareline.llm.personal_data import find_personal_data
from fareline.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    sha256,
    read_table_rows,
    add_extra_columns,
)
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn_check(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_personal_data(spark, texts):
    spans_by_id = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts))), "personal_data"
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_detectors_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"0129..@@+- ()aZ_é😀\n",
        "255",
        "256",
        "0007",
        "a.b",
        "+1 ",
        "4111 1111 1111 1111",
        "1.2.3.",
        "555-0100",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
        + EDGE_CASE_TEXTS * 2
        + ["a@b.c_d@e.f+g@h.i"]
    )
    for text, spans in zip(texts, detect_personal_data(spark, texts), strict=True):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_DETECTORS
        ] == find_reference_spans(text), text


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "4111-1111-1111-1111": [("card", 0.65)],
        "😀 my Visa is 4111-1111-1111-1111": [("card", 1.0)],
        "4111-1111-1111-1111 is your order": [("card", 0.35)],
        "card 4111-1111-1111-1112": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "see 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (202) 555-0142": [("local_phone", 0.65)],
        "call +1 (202) 555-0142": [("phone", 0.95)],
        "from 2001:db8::8a2e:7334 at 12:30:45, a::b::c": [("ipv6", 0.55)],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in detect_personal_data(spark, list(cases))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_detects_ibans_and_cards_with_trailing_characters(spark):
    cases = {
        "BE68 5390 0754 7034 EUR 20": [("iban", 0, 19)],
        "AT61 1904 3002 3457 3201 BIC XXXXATWW": [("iban", 0, 24)],
        "BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332 A": [
            ("iban", 0, 19),
            ("iban", 20, 49),
        ],
        "BE69 5390 0754 7034 EUR": [],
        "card 4111 1111 1111 1111 12/29": [("leading_card", 5, 24)],
        "card 4111111111111111 737": [("leading_card", 5, 21)],
        "card 4111 1111 1111 1112 12/29": [],
        "card 7 4111 1111 1111 1111 12": [],
        "rows 4111 1111 1111 1111 12": [],
    }
    for (text, expected), spans in zip(
        cases.items(), detect_personal_data(spark, list(cases)), strict=True
    ):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] not in REFERENCE_DETECTORS
        ] == expected, text


def test_large_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "1 " * 200_000,
        "x@" + "a." * 200_000 + "b",
        "é 10.0.0.1," * 20_000,
    ]
    findings = detect_personal_data(spark, texts)
    assert [len(spans) for spans in findings] == [0, 0, 0, 1, 20_000]
    assert findings[4][-1]["end"] == len(texts[4]) - 1


def test_redaction_covers_overlapping_findings_and_keeps_other_columns(spark):
    rows = [
        (1, "😀 a@b.example\ufeff +4111111111119, 10.0.0.1@c.d!"),
        (2, None),
        (3, ""),
        (None, "clean"),
    ]
    docs_df = add_extra_columns(documents(spark, rows), "personal_data", "start")
    result_df = find_personal_data(docs_df)
    redacted = collect_by_id(
        result_df.withColumn("text", redact(col("text"), col("personal_data"))), "text"
    )
    assert redacted == {
        1: "😀 [EMAIL]\ufeff [PHONE], [EMAIL]!",
        2: None,
        3: "",
        None: "clean",
    }
    assert result_df.columns == docs_df.columns
    assert not any(
        keyword in get_physical_plan(result_df) for keyword in ("Python", "Exchange")
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_on_generated_documents_matches_reference_regexes(spark, generated_dir):
    report_by_id = {
        row.doc_id: row
        for row in queries.personal_data_findings(spark, generated_dir).collect()
    }
    for doc in read_table_rows(generated_dir):
        spans, row = find_reference_spans(doc["text"]), report_by_id[doc["doc_id"]]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
