"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context words raise or lower their score. Emails, IP addresses, cards, international phone
numbers and IBANs are distinctive enough to be reported in any context. Nine or ten digits are
ambiguous, so social security and national phone numbers require a supporting context word.

Each text is scanned within its input partition, in linear time. No shuffle is needed.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from covertide.llm.batches import map_texts
from covertide.llm.documents import select_id_and_text

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Words that suggest a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release sample serial sku test tracking version".split()
)

_LETTERS = regex.compile(r"\p{L}+")
_DIGIT = regex.compile(r"[0-9]")


class Span(NamedTuple):
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII.

    Every match of `pattern` contains a character from `needs`, so texts without any are skipped.
    `confirm` returns the length of a candidate's valid prefix, or 0 to reject it.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[str], int]
    score: float
    supporting_words: str

    def find(self, text: str) -> Iterator[Span]:
        """Yield leftmost non-overlapping matches. Substrings of rejected matches aren't retried."""
        if not any(character in text for character in self.needs):
            return
        for match in regex.finditer(self.pattern, text):
            if length := self.confirm(match.group()):
                start, end = match.start(), match.start() + length
                yield Span(self.kind, start, end, self._in_context(text, start, end))

    def _in_context(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
        context_words = set(
            _LETTERS.findall(
                f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
            )
        )
        has_positive = not context_words.isdisjoint(self.supporting_words.split())
        has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(1.0, self.score + SUPPORT * has_positive - DOUBT * has_negative), 2
        )


def passes_luhn(digits: Sequence[str]) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Verify the ISO 13616 checksum: first four characters moved last, letters mapped to 10-35."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _validate_card(proposal: str) -> int:
    digits = _DIGIT.findall(proposal)
    return len(proposal) * (13 <= len(digits) <= 19 and passes_luhn(digits))


def _validate_ipv4(proposal: str) -> int:
    octets = [octet.lstrip("0") or "0" for octet in proposal.split(".")]
    return len(proposal) * all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _validate_phone(proposal: str) -> int:
    return len(proposal) * (9 <= len(_DIGIT.findall(proposal)) <= 15)


def _validate_iban(proposal: str) -> int:
    """Return the length of the longest valid IBAN prefix, or 0 if there is none.

    A match written in groups may include a short trailing word, such as a currency code.
    """
    while len(iban := proposal.replace(" ", "")) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return len(proposal)
        proposal = proposal.rpartition(" ")[0]
    return 0


def _validate_ipv6(proposal: str) -> int:
    try:
        ipaddress.IPv6Address(proposal)
    except ValueError:
        return 0
    # Short forms such as `a::b` are far more likely to be source code.
    return len(proposal) * (sum(map(bool, proposal.split(":"))) >= 3)


def _validate_ssn(proposal: str) -> int:
    area, group, serial = map(int, regex.split("[ -]", proposal))
    return len(proposal) * (0 < area < 900 and area != 666 and group > 0 and serial > 0)


_DIGITS = "0123456789"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telephone"
# Patterns that begin with a repeated character class are anchored to the start of the run or of the
# search. This finds the same spans without rescanning a long run from each of its characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        len,
        0.8,
        "contact email mail write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGITS,
        _validate_ipv4,
        0.7,
        "address host ip",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGITS,
        _validate_card,
        0.7,
        "amex card credit debit mastercard visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        _validate_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _DIGITS,
        _validate_iban,
        0.8,
        "account bank iban transfer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        ":",
        _validate_ipv6,
        0.6,
        "address host ip ipv",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        _DIGITS,
        _validate_ssn,
        0.4,
        "social security ssn taxpayer",
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _DIGITS,
        len,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    mask: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` that score at least `min_score`.

    Spans are ordered by kind, then by start, and different kinds may overlap. With `mask`,
    `masked_text` replaces each span with `<KIND>`, using the first span's kind where they overlap.
    Null text is treated as empty and has no spans. Rows are scanned independently, so null and
    duplicate ids pass through. Empty input produces an empty result.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        spans = [
            [
                span
                for recognizer in recognizers
                for span in recognizer.find(text)
                if span.score >= min_score
            ]
            for text in texts
        ]
        return [
            batch["doc_id"],
            spans,
            *([list(map(_mask_spans, texts, spans))] if mask else []),
        ]

    schema = (
        f"doc_id bigint, spans {SPANS_SCHEMA}{', masked_text string' if mask else ''}"
    )
    return map_texts(select_id_and_text(docs), scan_batch, schema)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
