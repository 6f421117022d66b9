from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from covertide.llm.hilbert import hilbert_index
from covertide.llm.nearest_neighbours import HilbertSearchConfig, nearest_neighbours
from covertide.llm.queries import embedding_neighbours
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(result, vectors: np.ndarray) -> float:
    """Return recall@5 against exact cosine search, also validating ranks and scores."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = collect_sorted_rows(result), 0
    query_ids = range(0, len(vectors), 50)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 6)))
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, _, ids, scores = zip(*rows[5 * i : 5 * i + 5])
        assert list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(rows)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_table(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert recall(embedding_neighbours(spark, sample_dir), vectors) >= 0.9


def test_recall_on_out_of_sample_queries(spark):
    rng = np.random.default_rng(1)
    vectors = 3 + rng.normal(size=(40, 24))[rng.integers(40, size=12_000)]
    vectors += rng.normal(size=vectors.shape)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    config = HilbertSearchConfig(curves=12, sample_queries=60, block_rows=500)
    result = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 5, config)
    assert recall(result, vectors) >= 0.9


def test_handles_ties_and_invalid_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(i, [3.0, 0.0]) for i in range(10, 60)]
    rows += [(1, [1e300, 0.0]), (None, [1.0, 0.0])]
    rows += [(2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [0.0, 2.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"rank": F.lit(0), "digest": F.lit(0)}
    )
    result = nearest_neighbours(
        df, df.filter("vec_id IN (2, 11, 50) OR vec_id >= 100"), 3
    )
    assert collect_sorted_rows(result) == [
        *[(2, 1, 3, 1.0), (2, 2, 1, 0.0), (2, 3, 10, 0.0)],
        *[(11, 1, 1, 1.0), (11, 2, 10, 1.0), (11, 3, 12, 1.0)],
        *[(50, 1, 1, 1.0), (50, 2, 10, 1.0), (50, 3, 11, 1.0)],
    ]


def test_fewer_than_k_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], SCHEMA)
    assert collect_sorted_rows(nearest_neighbours(df, df, 5)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(df, df, 5).isEmpty()
