import random
from itertools import combinations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from covertide.llm.duplicate_lines import (
    LineDedupConfig,
    deduplicate_lines,
    drop_duplicate_lines,
)
from covertide.llm.line_similarity import edit_distance, normalize_lines, similar
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    find_connected_components,
    read_sample_texts,
    with_conflicting_columns,
    add_typos,
)
from tests.support import collect_sorted_rows

REPETITIVE_TEXT = st.lists(
    st.sampled_from(["a", "bc", "ab" * 9, generate_text(1, 4)]), max_size=6
).map("".join)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def normalize_line(line: str) -> bytes:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", line.replace("İ", "i").lower())
    return regex.sub("[0-9]+", "0", " ".join(words)).encode()


def deduplicate_lines_brute_force(texts: list, config: LineDedupConfig) -> list[tuple]:
    documents = [[] if text is None else text.split("\n") for text in texts]
    normalized_lines = sorted(
        {normalize_line(line) for lines in documents for line in lines} - {b""}
    )
    pairs = combinations(normalized_lines, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if similar(a.decode(), b.decode(), config.min_similarity)
    ]
    components = find_connected_components(normalized_lines, edges)
    seen = set()
    results = []
    for doc_id, lines in enumerate(documents):
        retained_lines = []
        for line in lines:
            normalized = normalize_line(line)
            if not normalized or components[normalized] not in seen:
                retained_lines.append(line)
            seen.add(components.get(normalized))
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines) if lines else None,
            )
        )
    return results


def test_normalizes_case_digits_and_punctuation():
    text = "  Posted on 12/03/2021 — by ÉMILE!\r\n--- *** … \t\n"
    assert normalize_lines(text.encode()) == [
        "posted on 0 0 0 by émile".encode(),
        b"",
        b"",
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 10))
def test_edit_similarity_matches_reference_levenshtein(a, b, tenths):
    expected = 10 * levenshtein(a, b) <= (10 - tenths) * max(len(a), len(b))
    assert similar(a, b, tenths / 10) == expected and edit_distance(
        a, b
    ) == levenshtein(a, b)


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXT, REPETITIVE_TEXT)
def test_similarity_is_exact_with_long_common_substrings(a, b):
    max_length = max(len(a), len(b), 1)
    distance = levenshtein(a, b)
    assert similar(a, b, 1 - distance / max_length)
    assert not distance or not similar(a, b, 1 - (distance - 1) / max_length)


def test_matches_brute_force_with_split_buckets(spark, small_dir):
    rng = random.Random(1)
    boilerplate = generate_text(1, 40)
    phrases = [f"{generate_text(i, 6)} the" for i in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        "Page 1 of 9\n\n---\nunique\nPAGE 22 OF 91.\n\n---",
        *(
            f"{generate_text(100 + i, 9)}\n{add_typos(boilerplate, i, i % 4)}"
            for i in range(150)
        ),
        # Reordered phrases have nearly identical fingerprints but low edit similarity.
        *(
            add_typos(" ".join(["the", *rng.sample(phrases, 5)]), i, i % 2)
            for i in range(90)
        ),
        generate_text(2, 40_000),
        add_typos(generate_text(2, 40_000), 1, 20),
    ]
    config = LineDedupConfig(bucket_rows=40)
    result = deduplicate_lines(create_corpus_df(spark, texts), config)
    assert sorted(collect_sorted_rows(result)) == deduplicate_lines_brute_force(
        texts, config
    )
    assert result.filter("text = 'Page 1 of 9\n\n---\nunique\n\n---'").count() == 1
    assert result.filter(f"doc_id = {len(texts) - 1}").first().n_removed == 1


def test_removes_only_lines_meeting_similarity_threshold(spark):
    lines = [generate_text(seed, 14 + seed % 50) for seed in range(200)]
    word_edited = [
        " ".join(
            "xxxx" if i % 15 == 13 else word for i, word in enumerate(line.split())
        )
        for line in lines[:100]
    ]
    char_edited = [add_typos(line, 1, len(line) // 15) for line in lines[100:150]]
    below_threshold = [add_typos(line, 1, len(line) // 8) for line in lines[150:]]
    short_lines = [generate_text(seed, 3) for seed in range(300, 350)]
    texts = [
        *lines,
        *short_lines,
        *word_edited,
        *char_edited,
        *below_threshold,
        *(add_typos(x, 1, 1) for x in short_lines),
    ]
    result = sorted(
        collect_sorted_rows(deduplicate_lines(create_corpus_df(spark, texts)))
    )
    assert result == deduplicate_lines_brute_force(texts, LineDedupConfig())
    assert sum(n_removed for _, _, n_removed, _ in result) == 200


def test_filter_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nc"),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "d"),
        (6, "B!\n--"),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    deduplicated_df = drop_duplicate_lines(docs)
    expected = [(5, "a\nb"), (5, "a\nb"), (5, "d"), (8, ""), (7, None), (None, "c")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_table(spark):
    assert deduplicate_lines(create_corpus_df(spark, [])).isEmpty()
