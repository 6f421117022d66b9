"""Test batch commits, keyed tables and scratch storage."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from covertide.storage import batches
from covertide.storage.batches import Table, UnreadableState
from covertide.storage.scratch import (
    SHUFFLE_CLEANUP,
    Workspace,
    resolve_output_folder,
    parked,
    get_scratch_root,
)
from tests.support import create_df, collect_sorted_rows

LOG_TABLE = Table("log", "id int, value string", as_csv=True)
KEYED_TABLE = Table("keyed", "id int, value string", key=["id"])


def commit(store, operation, table, rows, **options):
    batch = store.begin()
    getattr(batch, operation)(
        table, create_df(store.spark, table.schema, rows).coalesce(1), **options
    )
    batch.commit()
    return batch


def test_batch_is_not_visible_until_committed(spark, store):
    uncommitted_batch = store.begin()
    uncommitted_batch.append(
        LOG_TABLE, create_df(spark, LOG_TABLE.schema, [(1, "lost")])
    )
    uncommitted_batch.state["cursor"] = 1
    assert collect_sorted_rows(uncommitted_batch.read(LOG_TABLE)) == [(1, "lost")]
    assert (
        collect_sorted_rows(store.read(LOG_TABLE)) == [] and store.latest().state == {}
    )

    assert (
        commit(store, "append", LOG_TABLE, [(1, "kept")]).number
        == uncommitted_batch.number
    )
    with pytest.raises(FileExistsError):
        uncommitted_batch.commit()
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(1, "kept")]


def test_upserts_and_deletes_apply_across_compactions(store, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AT", 2)
    commit(store, "upsert", KEYED_TABLE, [(1, "a"), (2, "b"), (3, "c")])
    snapshot_df = store.read(KEYED_TABLE)
    commit(store, "delete", KEYED_TABLE, [(2, None), (3, None)])
    commit(store, "upsert", KEYED_TABLE, [(1, None)])
    last_batch = commit(store, "upsert", KEYED_TABLE, [(3, "back")])
    assert set(collect_sorted_rows(store.read(KEYED_TABLE))) == {(1, None), (3, "back")}
    assert collect_sorted_rows(last_batch.written(KEYED_TABLE)) == [(3, "back")]
    assert len(store.latest().folders[KEYED_TABLE.name]) == 2
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_compaction_preserves_appended_rows_with_schema_evolution(
    spark, store, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AT", 2)
    evolving_table = Table("growing", compacted=True)
    commit(store, "append", LOG_TABLE, [(1, "written once")])
    for schema, row in [
        ("a int", (1,)),
        ("b string, a int", ("x", 2)),
        ("b string", ("y",)),
    ]:
        batch = store.begin()
        batch.append(evolving_table, create_df(spark, schema, [row]))
        batch.commit()
    assert set(collect_sorted_rows(store.read(evolving_table))) == {
        (1, None),
        (2, "x"),
        (None, "y"),
    }
    assert len(store.latest().folders["growing"]) == 2
    assert list(store.latest().tables) == ["log", "growing"]


def test_only_affected_buckets_are_read_and_compacted(spark, store, monkeypatch):
    def extract_bucket_ids(paths) -> list[str]:
        return sorted(re.search(r"bucket_id=(\d+)", path)[1] for path in paths)

    monkeypatch.setattr(batches, "COMPACT_AT", 2)
    table = replace(KEYED_TABLE, bucket_by=["id"])
    expected = dict.fromkeys(range(100), "old")
    initial_paths = commit(store, "upsert", table, list(expected.items())).folders[
        table.name
    ]
    assert extract_bucket_ids(initial_paths) == list("01234567")
    # The first commit fixes the bucket count, so buckets=3 has no effect.
    for value in ("new", "newer"):
        commit(replace(store, buckets=3), "upsert", table, [(7, value)])

    pruned_df = store.latest().read(table, create_df(spark, "id bigint", [(7,)]))
    assert (
        collect_sorted_rows(pruned_df) == [(7, "newer")]
        and len(set(extract_bucket_ids(pruned_df.inputFiles()))) == 1
    )
    assert len(set(initial_paths) & set(store.latest().folders[table.name])) == 7
    assert dict(collect_sorted_rows(store.read(table))) == expected | {7: "newer"}


def test_workspace_keeps_only_results_and_restores_conf_on_exit(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    with Workspace(spark) as workspace:
        staged_df = workspace.table(spark.range(3))
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        result_df = workspace.result(staged_df.distinct())
    assert (
        result_df.count() == 3
        and not file.exists()
        and spark.conf.get(SHUFFLE_CLEANUP) == original_value
    )


def test_sync_writes_only_changed_rows_within_scope(spark, store):
    commit(
        store,
        "upsert",
        KEYED_TABLE,
        [(1, "same"), (2, "old"), (3, "gone"), (9, "outside")],
    )
    scope_df = create_df(spark, "id int", [(1,), (2,), (3,), (4,)])
    batch = commit(
        store, "sync", KEYED_TABLE, [(1, "same"), (2, "new"), (4, None)], among=scope_df
    )
    assert collect_sorted_rows(batch.written(KEYED_TABLE)) == [(2, "new"), (4, None)]
    assert set(collect_sorted_rows(store.read(KEYED_TABLE))) == {
        (1, "same"),
        (2, "new"),
        (4, None),
        (9, "outside"),
    }


# Intentionally corrupt commit records.
@pytest.mark.parametrize("text", ["", '{"number": 1, "sta', "[]", '{"number": 1}'])
def test_corrupt_commit_raises_instead_of_resetting_state(store, text):
    commit_path = Path(store.root, "commits", "0000000001.json")
    commit_path.parent.mkdir(parents=True)
    commit_path.write_text(text)
    with pytest.raises(UnreadableState):
        store.begin()


def test_staged_rows_are_written_to_scratch_and_deleted_on_exit(spark):
    with parked(spark, spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3 and file.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )
    assert not file.parent.exists()


def test_default_output_folder_is_logged(spark, caplog):
    assert (
        resolve_output_folder(spark, "chosen", "logs") == "chosen" and not caplog.text
    )
    assert resolve_output_folder(spark, None, "logs") in caplog.text


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///scratch"
