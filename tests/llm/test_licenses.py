import re

import pytest

from covertide.llm.license_templates import TEMPLATES, LicenseTemplate
from covertide.llm.licenses import LicenseScanConfig, scan_licenses
from covertide.llm.queries import license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, get_physical_plan, collect_sorted_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def detect_licenses_brute_force(text: str | None) -> tuple:
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_positions_match_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(sample_dir),
        "UNDER_the\nMit--license; cc-by-nc, Apache License (Version 2) CC BY NC",
        "mit license",
        "under a mit license, under the MİT license, under the mit licenses, cc by\u00a0nc",
        "apache license version 20 cc by",
        "cc by nc " * 5000 + generate_text(1, 50_000) + " under the mit license",
    ]
    result = license_labels(
        spark, write_corpus(create_corpus_df(spark, texts), tmp_path)
    )
    rows = sorted(collect_sorted_rows(result))
    assert [row[:6] for row in rows] == [
        (i, *detect_licenses_brute_force(x)) for i, x in enumerate(texts)
    ]
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (0.7 <= score <= 1) if labels else score == 0
    assert_scalable_plan(result)
    assert "Exchange" not in get_physical_plan(result)


def test_detects_every_template_at_correct_offset(spark):
    texts = [
        f"{generate_text(1, 7)}\n{template.text}\n{generate_text(2, 7)}"
        for template in TEMPLATES
    ]
    for row in scan_licenses(create_corpus_df(spark, texts)).collect():
        assert (row.doc_id, TEMPLATES[row.doc_id].label, 7, 1.0, True) in row.matches
        assert {match.label for match in row.matches} == {TEMPLATES[row.doc_id].label}


def test_edited_notices_match_unless_key_phrase_is_missing(spark):
    notice = next(
        x.text for x in TEMPLATES if x.text.startswith("Permission is hereby")
    )
    texts = [
        notice.replace("any person", "any person or firm").replace("merge", "blend"),
        notice.replace("free of charge", "for a fee"),
        " ".join(reversed(notice.split())),
    ]
    edited_row, missing_phrase_row, reversed_row = collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, texts)), "doc_id", "matches"
    )
    assert edited_row[1] and all(
        0.7 <= x["score"] < 1 and not x["exact"] for x in edited_row[1]
    )
    assert missing_phrase_row[1] == reversed_row[1] == []


def test_custom_templates_with_null_and_duplicate_ids_and_conflicting_columns(spark):
    # This license is fictional.
    config = LicenseScanConfig([LicenseTemplate("house", "Ashgrove house terms")])
    rows = [(1, "Ashgrove House Terms"), (1, "Ashgrove House Terms"), (None, None)]
    result = scan_licenses(
        with_conflicting_columns(create_corpus_df(spark, rows)), config
    )
    labels = collect_sorted_rows(result.select("doc_id", "matches.label"))
    assert labels == [(1, ["house"]), (1, ["house"]), (None, [])]
    assert scan_licenses(create_corpus_df(spark, []), config).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(
            create_corpus_df(spark, []),
            LicenseScanConfig([LicenseTemplate("short", "word")]),
        )
