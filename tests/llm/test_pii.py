"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_documents, collect_row_counts
from touchline.llm.pii import PII_TYPES, detect_pii, find_pii_spans, redact_pii
from touchline.llm.queries import personal_data_spans, read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_plain_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
        luhn_sum = sum(
            int(d) for pos, digit in enumerate(digits) for d in str(digit << pos % 2)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])),
        key=lambda span: span[1],
    )


_PIECES = "a b.c @ . - + ( ) 1 25 256 007 1.2.3 4111 41111111 +1 one [at] [dot] é ９ \u200b".split()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*_PIECES, " ", " at ", " dot "]), max_size=25).map(
        "".join
    )
)
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == expected_plain_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)mail(DOT)example{.}org"),
        ("email", "jo dot lee at example dot com"),
        ("email", "jo.lee AT example.com"),
        ("email", "jo @ example . com"),
        ("email", "jо＠ехample．com"),
        ("email", "j\u200bo@exam\u00adple.com"),
        ("email", "oﬃce@ﬁrm.example"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "one nine two dot zero dot two dot Four"),
        ("ip", "١٩٢.٠.٢.٤"),
        ("card", "four" + " one" * 15),
        ("card", "４１１１ 1111 one-one-one-one 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one (two zero two) five five five–0143"),
        ("phone", "＋1 202 555 0143"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguise):
    text = f"😀 two ﬁne [dot] words\u200b: \u200b{disguise}\u200b; one more"
    assert [
        (s.kind, text[s.start : s.end], s.disguised) for s in find_pii_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Read more at example.com or meet at noon. Bring one or two dot matrix prints.",
        "Version 1.2.3, someone, anyone, a surplus 1234567890, 300.1.1.1 and 4111111111111112",
        "Это обычный текст. Αυτό είναι κείμενο.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a@", "+1 ", "one ", " at a", "\u200b", "("]
)
def test_long_repetitive_input_takes_linear_time(unit):
    assert find_pii_spans(unit * 100_000) == []


def test_redaction_preserves_edge_case_rows_and_columns(spark):
    text = "Mail +12025550143@example.com, jo [at] example [dot] org or 192.0.2.1."
    docs = documents(
        spark, [(1, text), *edge_case_documents()], "personal_data redacted row"
    )
    redacted_df = redact_pii(docs)
    expected = [(1, "Mail [EMAIL], [EMAIL] or [IP]."), *edge_case_documents()]
    assert redacted_df.columns == docs.columns
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(expected)
    span_counts_df = detect_pii(docs).selectExpr("size(personal_data)")
    assert collect_row_counts(span_counts_df, "*") == {
        (4,): 1,
        (0,): len(edge_case_documents()),
    }


def test_empty_input(spark):
    assert detect_pii(redact_pii(documents(spark, []))).collect() == []


def test_query_matches_reference_on_full_table(medium):
    expected = Counter()
    for row in read_table(medium.spark, medium.folder, "documents").collect():
        spans = expected_plain_spans(row.text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        expected[
            row.doc_id,
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
            0,
        ] += 1
    assert (
        collect_row_counts(personal_data_spans(medium.spark, medium.folder), "*")
        == expected
    )
