"""Test the generic operators against brute-force results and under data skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from covertide.operators import intervals
from covertide.operators.components import connected_components
from covertide.operators.hints import run_concurrently, with_expensive_column
from covertide.operators.joins import lookup_join
from covertide.operators.neighbours import with_adjacent_rows
from covertide.operators.raking import rake
from covertide.operators.ranking import top_per_group
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SPAN_SCHEMA = "key int, first_day int, last_day int, priority int"


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(1)
    starts = [(rng.randrange(3), rng.randrange(-150, 150)) for _ in range(60)]
    return [
        (key, day, day + rng.randrange(20), rank)
        for rank, (key, day) in enumerate(starts)
    ]


def find_consecutive_ranges(days: set[tuple[int, int]]) -> list[tuple]:
    starts = sorted((key, day) for key, day in days if (key, day - 1) not in days)
    ends = sorted((key, day) for key, day in days if (key, day + 1) not in days)
    return [(key, first, last) for (key, first), (_, last) in zip(starts, ends)]


def test_merged_spans_gaps_and_overlaps_match_brute_force(spark, spans):
    depth = Counter(
        (key, day) for key, first, last, _ in spans for day in range(first, last + 1)
    )
    spans_df = create_df(spark, SPAN_SCHEMA, spans)
    merged = find_consecutive_ranges(set(depth))
    assert (
        collect_sorted_rows(intervals.merge_spans(spans_df, ["key"]).drop("span_count"))
        == merged
    )
    assert collect_sorted_rows(intervals.find_gaps(spans_df, ["key"], 7)) == [
        (key, last, first)
        for (key, _, last), (next_key, first, _) in zip(merged, merged[1:])
        if key == next_key and first - last > 7
    ]
    assert collect_sorted_rows(intervals.find_overlaps(spans_df, ["key"])) == [
        (key, first, last, max(depth[key, day] for day in range(first, last + 1)))
        for key, first, last in find_consecutive_ranges(
            {day for day, count in depth.items() if count > 1}
        )
    ]


@pytest.mark.parametrize("choose", [max, min])
def test_covering_priority_matches_brute_force(spark, spans, choose):
    spans = [*spans, (0, 100, intervals.OPEN_END_DAY, 30)]
    points = [(key, day) for key in range(4) for day in [*range(-160, 180), 2_000_000]]
    result_df = intervals.with_covering_priority(
        create_df(spark, "key int, day int", points),
        create_df(spark, SPAN_SCHEMA, spans),
        ["key"],
        F.col("priority"),
        highest=choose is max,
        block_days=16,
    )
    assert {
        (key, day): priority for key, day, priority in collect_sorted_rows(result_df)
    } == {
        (key, day): choose(
            (p for k, a, b, p in spans if k == key and a <= day <= b), default=None
        )
        for key, day in points
    }


@pytest.mark.parametrize("by_value", [False, True])
def test_adjacent_rows_match_window_lag_and_lead(spark, by_value):
    rng = random.Random(2)
    values = [
        (rng.choice([1, 1, 1, 2, None]), rng.choice([*range(9), None]))
        for _ in range(400)
    ]
    df = create_df(
        spark, "id int, key int, value int", [(n, *row) for n, row in enumerate(values)]
    )
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("value"), "id")
    expected_df = df.select("id", F.lag("id").over(window), F.lead("id").over(window))
    slice_by = F.coalesce("value", F.lit(99)) if by_value else None
    with settings(spark, NO_COALESCE_CONF):
        result_df = with_adjacent_rows(df, ["key"], ["value", "id"], ["id"], slice_by)
        result_df = result_df.select("id", "previous.id", "next.id")
        assert_same_rows(
            result_df.toDF("id", "lag", "lead"), expected_df.toDF("id", "lag", "lead")
        )


def test_adjacent_rows_distribute_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "id * 0 AS key", "id % 1 AS value"
    )
    # Each sort task writes one file; limit the partition size so each is read by a separate task.
    file_per_task_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with settings(
        spark,
        {
            **NO_COALESCE_CONF,
            **file_per_task_conf,
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        result_df = with_adjacent_rows(duplicates_df, ["key"], ["value"], ["value"])
        result_df = result_df.withColumn("task", F.spark_partition_id())
        interior_df = result_df.filter(F.isnotnull("previous") & F.isnotnull("next"))
        assert interior_df.count() == 40_000 - 2
        assert get_max_partition_share(interior_df) < 0.3


def test_lookup_join_uses_skew_join_with_aggregated_lookup(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    skewed_df = spark.range(0, 120_000, 1, 8).select(
        key, F.md5(F.hex("id")).alias("text")
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("text"), F.sum("count"))
        )
        assert len(totals_df.collect()) == 5000
        assert "skew=true" in get_physical_plan(totals_df)


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = create_df(spark, "key int", [(1,), (None,)])
    lookup_df = create_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (1, "one"),
        (None, None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], nulls_equal=True))[
        1
    ] == (None, "none")


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 2
    )
    assert collect_sorted_rows(top_df, "id", "rank") == [(0, 1), (1, 1), (2, 2), (3, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_expensive_column_is_not_inlined_into_filter(spark):
    digests_df = with_expensive_column(
        spark.range(9), "digest", F.md5(F.col("id").cast("string"))
    )
    assert get_physical_plan(digests_df.filter("digest > '8'")).count("md5(") == 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(1000, 9000), 200)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(10, 300)]]
    edges += [(1, 2), (2, 1), (1, 2), (3, 3), (4, None)]
    expected = [(node, min(chain), 200) for node in chain] + [(1, 1, 2), (2, 1, 2)]
    expected += [(node, 10, 291) for node in [500, *range(10, 300)]]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(create_df(spark, "a string, b string", [])).isEmpty()


CELL_SCHEMA = "firm int, kind string, year int, exposure int, actual double"


def test_raking_recovers_factors_from_sparsely_connected_firms(spark):
    rng = random.Random(4)
    year_factors = [rng.uniform(0.2, 5) for _ in range(9)]
    kind_factors = {f"kind {i}": 1 + 29 * i / 249 for i in range(250)}
    cells = [
        (
            firm,
            kind,
            year,
            exposure,
            exposure * (firm + 1) * factor * year_factors[year],
        )
        for firm in range(8)
        for year, exposure in [(firm, 300), (firm + 1, 1)]
        for kind, factor in kind_factors.items()
    ]
    fitted_df = rake(create_df(spark, CELL_SCHEMA, cells), "firm", ["kind", "year"])
    np.testing.assert_allclose(
        *zip(*collect_sorted_rows(fitted_df, "fitted", "actual")), rtol=1e-4
    )


def test_raking_matches_hand_calculated_values(spark):
    cells = [
        (1, "a", 1, 2, 10.0),
        (1, "b", 1, 2, 50.0),
        (2, "a", 1, 1, 30.0),
        (2, "b", 1, 1, 10.0),
    ]
    fitted_df = rake(create_df(spark, CELL_SCHEMA, cells), "firm", ["kind"])
    assert [row[-1] for row in collect_sorted_rows(fitted_df)] == pytest.approx(
        [24, 36, 16, 24]
    )
