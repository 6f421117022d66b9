import random

from covertide.llm import groups
from covertide.storage.scratch import Workspace
from tests.llm.corpora import find_connected_components
from tests.support import create_df, collect_sorted_rows


def test_components_are_independent_of_edge_partitioning(spark, monkeypatch):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-150, 150), 2)) for _ in range(140)]
    expected = sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
    for edges_per_task in (1000, 50):
        monkeypatch.setattr(groups, "LINKS_PER_TASK", edges_per_task)
        with Workspace(spark) as workspace:
            components_df = groups.find_components(
                create_df(spark, "a bigint, b bigint", edges), workspace
            )
            assert collect_sorted_rows(components_df) == expected
