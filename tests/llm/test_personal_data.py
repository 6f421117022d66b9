"""All addresses and numbers here are synthetic or are examples published by their issuers."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from covertide.llm.personal_data import RECOGNIZERS, find_personal_data
from covertide.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()é😀01",
    "255.",
    "256.",
    "1.2.",
    "a@b.c",
    "4111111111111111",
    "+1 555 0100",
]


def is_valid(entity_type: str, matched_text: str) -> bool:
    digits = [int(x) for x in reversed(matched_text) if x.isdigit()]
    if entity_type == "card":
        luhn_sum = sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if entity_type == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return entity_type == "email" or 9 <= len(digits) <= 15


def brute_force(text: str | None) -> list[tuple]:
    return [
        (entity_type, *match.span())
        for entity_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(entity_type, match.group())
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        span[:3] for recognizer in RECOGNIZERS[:4] for span in recognizer.find(text)
    ] == brute_force(text)


def test_base_spans_match_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(sample_dir),
        "😀 a@b.example_c@d.example 1.2.3.4.5 300.1.2.3.4 0001.2.3.4",
        "test order version 4111-1111-1111-1111, 4111111111111112, +1 (202) 555-0100, 192.0.2.1",
    ]
    expected = []
    for doc_id, spans in enumerate(map(brute_force, texts)):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == entity_type for span in spans)
            for entity_type in REFERENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    corpus_dir = write_corpus(create_corpus_df(spark, texts), tmp_path)
    assert collect_sorted_rows(personal_data_spans(spark, corpus_dir)) == expected


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "BE68 5390 0754 7034 EUR": "<IBAN> EUR",
        "SSN: 219-09-9999": "SSN: <SSN>",
        "SSN: 666-09-9999": None,
        "219-09-9999": None,
        "Call (202) 555-0100": "Call <NATIONAL_PHONE>",
        "Part 202-555-0100": None,
        "from 2001:db8::7334 at 12:30:45": "from <IPV6> at 12:30:45",
        "4111111111111111@shop.example!": "<EMAIL>!",
    }
    masked = find_personal_data(create_corpus_df(spark, list(cases)), mask=True)
    expected = list(
        enumerate(masked_text or original for original, masked_text in cases.items())
    )
    assert collect_sorted_rows(masked, "doc_id", "masked_text") == expected

    card_texts = [f"{word} 4111111111111111" for word in ("Visa", "plain", "invoice")]
    scored = find_personal_data(create_corpus_df(spark, card_texts)).select(
        "doc_id", "spans.score"
    )
    assert collect_sorted_rows(scored) == [(0, [1.0]), (1, [0.7]), (2, [0.5])]


def test_handles_long_text_null_and_duplicate_ids_conflicting_columns_and_empty_table(
    spark,
):
    long_text = " ".join(
        ["a" * 500_000 + "@", "7" * 500_000 + ".1.1.1", "+1" + " (" * 250_000]
    )
    rows = [(1, "a@b.example"), (1, "a@b.example"), (None, long_text)]
    result = find_personal_data(with_conflicting_columns(create_corpus_df(spark, rows)))
    assert collect_sorted_rows(result.select("doc_id", "spans.end")) == [
        (1, [11]),
        (1, [11]),
        (None, []),
    ]
    assert find_personal_data(create_corpus_df(spark, [])).isEmpty()
