"""Tests for line matching with small vocabularies and dense buckets. All lines are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from covertide.llm import line_bands
from covertide.llm.duplicate_lines import LineDedupConfig, deduplicate_lines
from covertide.llm.line_candidates import find_candidate_pairs
from covertide.llm.line_crowds import find_links_in_dense_buckets
from covertide.llm.line_similarity import LinePool, edit_distance, similar
from covertide.storage.scratch import Workspace
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    find_connected_components,
    add_typos,
)
from tests.llm.test_duplicate_lines import deduplicate_lines_brute_force
from tests.support import create_df, collect_sorted_rows

BANDS = range(line_bands.required_band_count(0.9, 0.01))


@pytest.mark.parametrize(
    "letters", ["ab", "abcdé😀 ", [chr(0x4E00 + i) for i in range(300)]]
)
@pytest.mark.parametrize("size", [3, 40, 150, 620])
def test_vectorized_similarity_matches_exact_edit_distance(letters, size):
    rng = random.Random(size)
    chars, lines = rng.choices(letters, k=size), [""]
    for _ in range(30):
        for _ in range(size // 40 + 1):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 2)] = rng.choices(
                letters, k=rng.randint(0, 2)
            )
        lines.append("".join(chars))
    pairs = np.array(list(combinations(range(len(lines)), 2))).T
    pool = LinePool(lines)
    distances = np.array([edit_distance(lines[a], lines[b]) for a, b in pairs.T])
    for tenths in (0, 6, 7, 8, 9, 10):
        expected = 10 * distances <= (10 - tenths) * pool.sizes[pairs].max(axis=0)
        assert (pool.similar(pairs, tenths / 10) == expected).all()


def test_small_shared_vocabulary_produces_few_candidate_pairs(spark):
    rng = random.Random(1)
    vocabulary = generate_text(1, 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    lines = [" ".join(rng.choices(vocabulary, weights, k=30)) for _ in range(2000)]
    lines_df = create_df(spark, "node bigint, text string", list(enumerate(lines)))
    with Workspace(spark) as workspace:
        assert (
            find_candidate_pairs(lines_df, BANDS, 0.9, 1 << 16, workspace).count()
            < len(lines) / 4
        )


@pytest.mark.parametrize("tile_rows", [6, 100])
def test_dense_bucket_emits_one_edge_per_component_merge(spark, tile_rows):
    boilerplate = generate_text(1, 20)
    words = generate_text(2, 900).split()
    variants = [add_typos(boilerplate, i, 5 + i % 5) for i in range(90)]
    short_lines = [" ".join(words[i : i + 3]) for i in range(0, 900, 3)]
    lines = [
        *variants,
        *short_lines,
        *(add_typos(line, 1, 1) for line in short_lines[::5]),
    ]
    nodes = range(len(lines))
    get_bucket = lambda node: int(node < len(variants))
    pairs = [
        (a, b) for a, b in combinations(nodes, 2) if similar(lines[a], lines[b], 0.9)
    ]
    initial_components = find_connected_components(nodes, pairs[:20])
    expected = find_connected_components(nodes, pairs)
    members = [(node, get_bucket(node), initial_components[node]) for node in nodes]
    members = create_df(spark, "node bigint, bucket bigint, component bigint", members)
    line_sketches = list(zip(nodes, lines, line_bands.compute_sketches(lines)))
    line_sketches = spark.createDataFrame(
        line_sketches, "node bigint, text string, sketch binary"
    )
    with Workspace(spark) as workspace:
        edges = collect_sorted_rows(
            find_links_in_dense_buckets(
                members, line_sketches, BANDS, 0.9, 13, tile_rows, workspace
            )
        )
    assert find_connected_components(nodes, [*pairs[:20], *edges]) == expected
    if tile_rows == 100:
        assert len(edges) < len(pairs) / 3


def test_matches_brute_force_with_sharded_buckets(spark):
    boilerplate = generate_text(3, 20)
    texts = [add_typos(boilerplate, i, 1 if i % 4 else 10 + i % 3) for i in range(240)]
    config = LineDedupConfig(bucket_rows=2)
    result = deduplicate_lines(create_corpus_df(spark, texts), config)
    assert sorted(collect_sorted_rows(result)) == deduplicate_lines_brute_force(
        texts, config
    )
