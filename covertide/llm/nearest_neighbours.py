"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Every vector gets a key on each of several Hilbert curves (`hilbert`). The keys are
range-partitioned and numbered, which turns each curve into a sorted list. A query's candidates are
the rows within a window around its position in each list. Candidates from all curves are merged
and ranked by exact cosine similarity.

The required window size depends on the data: small for clustered vectors, large for unstructured
ones. A bounded sample of the queries is therefore also answered by brute force, and the smallest
window that reaches the target recall on that sample is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertide.llm.hilbert import Curves
from covertide.llm.prefix_sums import range_partition, with_exclusive_prefix_sum
from covertide.operators.joins import lookup_join
from covertide.operators.python_steps import Batches, map_batches, iter_run_bounds
from covertide.operators.ranking import top_per_group
from covertide.storage.scratch import Workspace

PROBES_PER_BATCH = 256
NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
MATCHES_SCHEMA = "probe bigint, point bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class HilbertSearchConfig:
    """Settings for searching `curves` Hilbert curves over projections onto `dimensions` axes.

    The window is tuned to reach `recall` on at most `sample_queries` queries, which are also used
    to centre the curves. It spans at least `min_window` rows on each side. `block_rows` is the
    number of rows of a curve held in memory at once, and affects only performance.
    """

    curves: int = 32
    dimensions: int = 15
    recall: float = 0.97
    sample_queries: int = 256
    min_window: int = 32
    block_rows: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: HilbertSearchConfig = HilbertSearchConfig(),
) -> DataFrame:
    """Return each query's top `count` matches as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Rows with the query's own id are excluded, and ties
    go to the smaller id. The score is the cosine similarity of the original vectors, in double
    precision.

    Rows are ignored if their id is null, or if their vector is null, is all zeros, has a null or
    non-finite component, or differs from the most common length. Duplicate ids are resolved by
    keeping the smallest vector. If either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        vectors = workspace.table(_prepare_vectors(vectors))
        has_expected_dim = (
            F.size("embedding")
            == vectors.agg(F.mode(F.size("embedding"), True)).first()[0]
        )
        queries = workspace.table(_prepare_vectors(queries).filter(has_expected_dim))
        # Fetch one extra neighbour, since one of them may be the query itself.
        items = workspace.table(
            _index_points_and_probes(
                vectors.filter(has_expected_dim), queries, count + 1
            )
        )
        probes = items.filter("is_probe")
        sample = probes.orderBy("digest").limit(config.sample_queries).toArrow()
        if not len(sample):
            return spark.createDataFrame([], NEIGHBOURS_SCHEMA)
        sample = sample.combine_chunks().to_batches()[0]

        curves = Curves.around(
            _normalize_vectors(sample), config.curves, config.dimensions, config.seed
        )
        positions = _places(items, curves, workspace)
        window_size = _tune_window_size(items, sample, positions, count, config)
        candidates = _search_windows(
            items, positions, window_size, count + 1, config.block_rows
        )

        query_probes = lookup_join(
            queries, probes.select("digest", "item"), ["digest"], "inner"
        )
        query_probes = query_probes.select(
            F.col("vec_id").alias("query_id"), F.col("item").alias("probe")
        )
        matches = lookup_join(
            query_probes, _keep_top_matches(candidates, count + 1), ["probe"], "inner"
        )
        non_self_matches = matches.filter(F.col("vec_id") != F.col("query_id"))
        nearest = top_per_group(
            non_self_matches, ["query_id"], _nearest_first_order(), count
        )
        return workspace.result(nearest.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    df = df.filter(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    digest = F.unhex(F.md5(F.col("embedding").cast("array<double>").cast("string")))
    return df.agg(F.min("embedding").alias("embedding")).withColumn("digest", digest)


def _index_points_and_probes(
    vectors: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Assign item ids to the searchable vectors (*points*) and distinct query vectors (*probes*).

    Duplicate vectors have equal scores, so only the `count` smallest ids can appear in a result.
    """
    order_by = ["vec_id"]
    points = top_per_group(
        vectors.withColumn("is_probe", F.lit(False)), ["digest"], order_by, count
    )
    probes = top_per_group(
        queries.withColumn("is_probe", F.lit(True)), ["digest"], order_by, 1
    )
    items = points.unionByName(probes).drop("rank")
    return items.withColumn("item", F.monotonically_increasing_id())


def _places(items: DataFrame, curves: Curves, workspace: Workspace) -> DataFrame:
    """Return each item's positions as `places`: the number of points before it on each curve."""

    def compute_keys(batches: Batches) -> Iterator[list]:
        for batch in batches:
            unit_vectors = _normalize_vectors(batch)
            for curve in range(len(curves.axes)):
                item_columns = batch.select(["vec_id", "is_probe", "item"]).columns
                yield [
                    np.full(len(batch), curve),
                    curves.keys(unit_vectors, curve),
                    *item_columns,
                ]

    curve_keys = map_batches(
        items,
        compute_keys,
        "curve int, key bigint, vec_id bigint, is_probe boolean, item bigint",
    )
    order_by = ["key", "vec_id", "is_probe"]
    partitioned = workspace.table(range_partition(curve_keys, "curve", *order_by))
    ranked = with_exclusive_prefix_sum(
        partitioned, "place", (~F.col("is_probe")).cast("int"), ["curve"], order_by
    )
    positions = F.sort_array(F.collect_list(F.struct("curve", "place")))["place"]
    return workspace.table(ranked.groupBy("item").agg(positions.alias("places")))


def _tune_window_size(
    items: DataFrame,
    sample: pa.RecordBatch,
    positions: DataFrame,
    count: int,
    config: HilbertSearchConfig,
) -> int:
    """Return the smallest window that reaches the target recall on the sample, over all curves."""

    def search_brute_force(batches: Batches) -> Iterator[list]:
        for points in batches:
            non_self_mask = (
                sample["vec_id"].to_numpy()[:, None] != points["vec_id"].to_numpy()
            )
            yield _top_matches(
                sample, points, _normalize_vectors(points), non_self_mask, count
            )

    ground_truth = _keep_top_matches(
        map_batches(
            items.filter(~F.col("is_probe")), search_brute_force, MATCHES_SCHEMA
        ),
        count,
    )
    for side in ("probe", "point"):
        ground_truth = lookup_join(
            ground_truth, positions.toDF(side, f"{side}_places"), [side], "inner"
        )
    distances = F.zip_with("probe_places", "point_places", lambda a, b: F.abs(a - b))
    min_distances = sorted(
        row[0] for row in ground_truth.select(F.array_min(distances)).collect()
    )
    return max(
        [
            config.min_window,
            count + 1,
            *min_distances[: ceil(config.recall * len(min_distances))],
        ]
    )


def _search_windows(
    items: DataFrame,
    positions: DataFrame,
    window_size: int,
    count: int,
    block_rows: int,
) -> DataFrame:
    """Return each probe's top matches in every curve block that its window overlaps."""
    position = F.col("place")
    radius = F.when(F.col("is_probe"), window_size).otherwise(0)
    window_start = F.greatest(position - radius, F.lit(0))
    window_end = position + radius
    blocks = F.sequence(
        F.floor(window_start / block_rows), F.floor(window_end / block_rows)
    )
    tiles = (
        items.join(positions, "item")
        .select("*", F.posexplode("places").alias("curve", "place"))
        .withColumn("block", F.explode(blocks))
        .withColumn("tile", F.col("block") * F.size("places") + F.col("curve"))
        .select("tile", "is_probe", "item", "vec_id", "place", "embedding")
    )

    def search_tiles(batches: Batches) -> Iterator[list]:
        """Buffer each tile's points, which sort first, then stream its probes against them."""
        current_tile, point_batches = None, []
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            for start, end in iter_run_bounds(2 * tile_ids + is_probe):
                if tile_ids[start] != current_tile:
                    current_tile, point_batches = tile_ids[start], []
                if not is_probe[start]:
                    point_batches.append(batch[start:end])
                elif point_batches:
                    yield from _match_within_window(
                        batch[start:end],
                        pa.concat_batches(point_batches),
                        window_size,
                        count,
                    )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "is_probe")
    return map_batches(sorted_tiles, search_tiles, MATCHES_SCHEMA)


def _match_within_window(
    probes: pa.RecordBatch, points: pa.RecordBatch, window_size: int, count: int
) -> Iterator[list]:
    normalized_points = _normalize_vectors(points)
    for start in range(0, len(probes), PROBES_PER_BATCH):
        probe_batch = probes[start : start + PROBES_PER_BATCH]
        in_window = (
            abs(probe_batch["place"].to_numpy()[:, None] - points["place"].to_numpy())
            <= window_size
        )
        yield _top_matches(probe_batch, points, normalized_points, in_window, count)


def _top_matches(
    probes: pa.RecordBatch,
    points: pa.RecordBatch,
    normalized_points: np.ndarray,
    candidate_mask: np.ndarray,
    count: int,
) -> list:
    """Return the top `count` points for each probe among those allowed by `candidate_mask`.

    Matrix multiplication rounds differently from block to block, so it is only used to shortlist
    candidates. Final scores are computed per pair, so a pair scores the same in every block.
    """
    normalized_probes = _normalize_vectors(probes)
    approx_scores = np.where(
        candidate_mask, normalized_probes @ normalized_points.T, -np.inf
    )
    kth = -min(count, len(points))
    cutoff = np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
    probe_idx, point_idx = np.nonzero(candidate_mask & (approx_scores >= cutoff))
    scores = np.zeros(len(probe_idx))
    for start, end in iter_run_bounds(probe_idx):
        scores[start:end] = (
            (
                normalized_points[point_idx[start:end]]
                * normalized_probes[probe_idx[start]]
            )
            .sum(axis=1)
            .clip(-1, 1)
        )
    order = np.lexsort([points["vec_id"].to_numpy()[point_idx], -scores, probe_idx])
    top_idx = order[
        np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < count
    ]
    top_points = points.select(["item", "vec_id"]).take(point_idx[top_idx])
    return [
        probes["item"].take(probe_idx[top_idx]),
        *top_points.columns,
        scores[top_idx],
    ]


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the vectors, dividing by the largest component first to avoid overflow."""
    vectors = batch["embedding"].flatten().cast(pa.float64(), safe=False).to_numpy()
    vectors = vectors.reshape(len(batch), -1)
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _keep_top_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        matches.distinct(), ["probe"], _nearest_first_order(), count
    ).drop("rank")


def _nearest_first_order() -> list[Column]:
    return [F.desc("score"), F.asc("vec_id")]
