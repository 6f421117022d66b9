"""Test reading all rows for selected group keys from a stored table."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from covertide.storage.batches import Table
from tests.support import create_df, get_physical_plan

SERIES_TABLE = Table(
    "series", "name string, day int, value int", key=["name", "day"], bucket_by=["name"]
)


def test_group_lookup_merge_and_window_sum_shuffle_table_once(spark, store):
    for rows in ([("a", 1, 1), ("a", 2, 2), ("b", 1, 4)], [("a", 2, 8)]):
        batch = store.begin()
        batch.upsert(SERIES_TABLE, create_df(spark, SERIES_TABLE.schema, rows))
        batch.commit()
    groups_df = store.latest().read_groups(
        SERIES_TABLE, create_df(spark, "name string", [("a",), ("a",)])
    )
    sums_df = groups_df.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("name").orderBy("day"))
    )
    assert sorted(map(tuple, sums_df.collect())) == [("a", 1, 1, 1), ("a", 2, 8, 9)]
    final_plan = get_physical_plan(sums_df).partition("Initial Plan")[0]
    assert final_plan.count("Exchange hashpartitioning") == 2
