"""Test detection and redaction of plain and obfuscated PII. All identifiers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm.deobfuscation import fold_homoglyphs
from stormledger.llm.pii import find_pii, personal_spans, redact_pii
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (1é😀İ７",
    "b.c",
    "0000255",
    "256",
    "1.2.3",
    "4111111111111111",
    "+1 555 0100",
]
OBFUSCATIONS = [" at ", " dot ", "[at]", "one ", "plus ", "\u200b"]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join))
def test_plain_spans_match_reference_regexes(text):
    expected = {
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    }
    spans = personal_spans(text)
    assert {span[:3] for span in spans if not span[3]} == expected
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "jo [at] example (dot) com"),
        ("email", "Ann AT mail DOT example DOT org"),
        ("email", "ann.lee at example.com"),
        ("email", "j\u043ehn\uff20ex\u0430mple\uff0ecom"),
        ("email", "ann\u200b@\u200bexample.com"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "plus one two zero two 555 zero one four three"),
        ("phone", "+49 drei null 5550 eins zwei drei"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, written):
    text = f"😀 İ a\u200b\u200b [dot] b two two; {written}; the end"
    actual = [
        (kind, text[start:end], obfuscated)
        for kind, start, end, obfuscated in personal_spans(text)
    ]
    assert actual == [(kind, written, True)]


@pytest.mark.parametrize(
    "text",
    [
        "meet at noon. Then one or two left",
        "read it at example.com",
        "un 4111111111111111 un",
    ],
)
def test_prose_is_not_flagged_as_obfuscated_pii(text):
    assert not any(obfuscated for *_, obfuscated in personal_spans(text))


def test_homoglyph_folding_preserves_length():
    chars = "".join(map(chr, range(0x20000)))
    assert len(fold_homoglyphs(chars)) == len(chars)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "@a.b ", "+1(", " at a", "one "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    personal_spans(unit * 200_000)
    assert time.process_time() - start_time < 10


def test_finds_and_redacts_pii_in_documents(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (7, "to j\u043ehn@example.com or 10.0.0.1")]
    )
    actual = collect_rows(find_pii(docs_df), "doc_id", "spans")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [(doc_id, list(map(tuple, spans))) for doc_id, spans in actual if spans] == [
        (7, [("email", 3, 19, True), ("email", 5, 19, False), ("ip", 23, 31, False)])
    ]
    redacted = collect_rows(redact_pii(docs_df), "doc_id", "text")
    assert redacted == [*EDGE_CASE_DOCUMENTS, (7, "to [EMAIL] or [IP]")]
    assert find_pii(documents(spark, [])).collect() == []
