"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is scanned twice: as written, and after a chain of transducers has reversed common
obfuscations. Each transducer records its length-changing edits, so that a span found in the
normalised text can be mapped back to offsets in the source.
"""

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from touchline.llm.frames import sanitize_text, with_computed_columns
from touchline.llm.texts import to_python_objects

PII_TYPES = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A half-open range of code points. `disguised` spans are found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class Edit(NamedTuple):
    """A length-changing replacement, with its offsets in the output and in the source."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


# Cyrillic and Greek letters mapped to their Latin lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "асеһіјорѕхуАВСЕНІЈКМОРЅТХ" "αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "acehijopsxyABCEHIJKMOPSTX" "aivopuABEZHIKMNOPTYX",
        strict=True,
    )
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_OPEN = r"(?: [\[({<]|[\[({<]) ?"
_CLOSE = r" ?[\])}>] ?"
_OBFUSCATED_DOT = rf"{_OPEN}(?i:dot|\.){_CLOSE}| (?i:dot|\.) (?=[A-Za-z0-9])"
# A bare lower-case "at" is a common word, so it matches only before a domain with an obfuscated dot.
_OBFUSCATED_AT = rf"{_OPEN}(?i:at|@){_CLOSE}| (?:AT|@) | [Aa]t (?=[A-Za-z0-9.-]{{1,253}}+(?:{_OBFUSCATED_DOT}))"


def _normalise_character(character: str) -> str:
    """Map a character to its ASCII equivalent, if it has one. Invisible characters are removed."""
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "-" if category == "Pd" else ""
    normalised = unicodedata.normalize("NFKC", character)
    return (
        normalised if normalised.isascii() else _HOMOGLYPHS.get(normalised, character)
    )


TRANSDUCERS = (
    Transducer(
        re.compile("[^\x00-\x9f\xc0-ɏ]"), lambda match: _normalise_character(match[0])
    ),
    Transducer(
        re.compile(
            rf"(?ai)\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"(?:plus|Plus|PLUS)(?<!\w.{4}) ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(_OBFUSCATED_AT), lambda _: "@"),
    Transducer(re.compile(_OBFUSCATED_DOT), lambda _: "."),
)

# These patterns avoid catastrophic backtracking: each runs in linear time on any input.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add `personal_data`, each text's PII spans sorted by start and then kind, without a shuffle.

    A null text is treated as empty and has no spans. Rows are scanned independently, including
    duplicates. An existing `personal_data` column is replaced, and empty input gives an empty result.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [[find_pii_spans(text) for text in to_python_objects(texts)]]

    schema_ddl = "personal_data array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return with_computed_columns(
        docs, sanitize_text(), schema_ddl, lambda: detect_batch
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`; overlapping spans share a tag.

    All rows are kept, null text stays null, and other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [[_redact_text(text) for text in to_python_objects(texts)]]

    nested_docs = docs.select(struct("*").alias("row"))
    nested_docs = with_computed_columns(
        nested_docs, sanitize_text("row.text"), "redacted string", lambda: redact_batch
    )
    redacted_row = col("row").withField("text", coalesce("redacted", "row.text"))
    return nested_docs.select(redacted_row.alias("row")).select("row.*")


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, including obfuscated ones found only after normalisation."""
    spans = list(_find_identifiers(text))
    normalised, edit_history = text, []
    for transducer in TRANSDUCERS:
        normalised, edits = transducer(normalised)
        edit_history.append(edits)
    if normalised != text:
        literal_spans = set(spans)
        for kind, start, end, _ in _find_identifiers(normalised):
            normalised_value = normalised[start:end]
            for edits in reversed(edit_history):
                start = _source_start(edits, start)
                end = _source_end(edits, end)
            if (
                text[start:end] != normalised_value
                and Span(kind, start, end) not in literal_spans
            ):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def _source_start(edits: list[Edit], start: int) -> int:
    if not (num_preceding := bisect_right(edits, start, key=lambda edit: edit.start)):
        return start
    edit = edits[num_preceding - 1]
    return edit.source_start if start < edit.end else edit.source_end + start - edit.end


def _source_end(edits: list[Edit], end: int) -> int:
    if not (num_preceding := bisect_left(edits, end, key=lambda edit: edit.start)):
        return end
    edit = edits[num_preceding - 1]
    return edit.source_end + max(0, end - edit.end)


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type that pass its validation."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if it has no PII, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None
