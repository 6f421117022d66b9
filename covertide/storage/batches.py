"""Transactional storage that commits a job's tables and state atomically.

    <root>/<table>/batch_id=<n>/attempt_id=<random>/[bucket_id=<b>/]part-...
    <root>/commits/<n>.json

Each batch writes to its own folders and then publishes a small commit record, which holds the
job's state and lists every active folder. Readers use the latest record, so they never see a
partially written batch, and a retry reuses the failed batch's number. Files are never overwritten
or deleted. Only one job may write to a root at a time.

Tables that batches merge into are hash-bucketed by key. A batch reads, and periodically compacts,
only the affected buckets.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.operators.ranking import latest_per_key
from covertide.schemas import to_ddl
from covertide.sources import csv_files
from covertide.storage.files import (
    list_child_names,
    find_last_match,
    write_atomically,
    read_text,
)

# An eligible table or bucket is compacted into one folder once it has this many folders.
COMPACT_AT = 16
DEFAULT_BUCKETS = 8
# Each task writes one file per bucket. Above this many buckets, rows are shuffled by bucket first.
FILES_PER_TASK = 8


class UnreadableState(RuntimeError):
    """A commit record exists but is unusable. Restarting from scratch would load all data twice."""


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted if the table has a `key` and appended otherwise.

    Without a `schema`, the schemas of all batches are merged. Keyed tables are compacted
    periodically. Other tables opt in with `compacted`, which loses track of which batch wrote each
    row. `bucket_by` lists the lookup columns, which must be part of the key if there is one.
    """

    name: str
    schema: str | None = None
    key: Sequence[str] = ()
    as_csv: bool = False
    compacted: bool = False
    bucket_by: Sequence[str] = ()


@dataclass
class Snapshot:
    """A store's tables and state as of a given batch. `number` is 0 before the first commit."""

    spark: SparkSession
    root: str
    number: int = 0
    state: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    tables: dict[str, Table] = field(default_factory=dict)
    buckets: int = DEFAULT_BUCKETS

    def has(self, table: Table) -> bool:
        """Return whether any batch has written to the table."""
        return table.name in self.folders

    def read(
        self, table: Table, among: DataFrame | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table's current rows, optionally filtered to those matching a row in `among`.

        For a keyed table, the columns of `among` must be part of the key. If they include
        `bucket_by`, other buckets are pruned before file listing. Columns in `without` are
        neither read nor shuffled.
        """
        folders = self.folders.get(table.name, [])
        if among is not None and folders and self._bucket_by(table):
            folders = self._touched(table, folders, among)
        df = self._scan(table, folders).drop(*without)
        if among is not None:
            df = lookup_join(
                df, among.distinct(), among.columns, "left_semi", nulls_equal=True
            )
        return _resolve_current_rows(table, folders, df)

    def read_groups(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the group keys in `keys_df`, like `read` with `among`.

        Each group must fit in one task, and null keys never match. A single shuffle on the group
        keys serves the join, the deduplication and any downstream per-group window or aggregation.
        """
        folders = self.folders.get(table.name, [])
        if folders and self._bucket_by(table):
            folders = self._touched(table, folders, keys_df)
        df = self._scan(table, folders).repartition(*keys_df.columns)
        matched_df = df.join(keys_df.distinct().hint("merge"), keys_df.columns).select(
            *df.columns
        )
        return _resolve_current_rows(table, folders, matched_df)

    def read_batches(self, table: Table) -> DataFrame:
        """Read the rows as written by each batch, with the batch number in `batch_id`."""
        return self._scan(table, self.folders.get(table.name, []))

    def _bucket_by(self, table: Table) -> Sequence[str]:
        """Return the bucketing columns, which are fixed by the table's first write."""
        return self.tables.get(table.name, table).bucket_by

    def _bucket(self, table: Table) -> Column:
        bucket_columns = [F.col(name).cast("string") for name in self._bucket_by(table)]
        return F.pmod(F.xxhash64(*bucket_columns), F.lit(self.buckets)).cast("int")

    def _touched(self, table: Table, folders: list[str], among: DataFrame) -> list[str]:
        if not set(self._bucket_by(table)) <= set(among.columns):
            return folders
        bucket_ids = {
            str(row[0])
            for row in among.select(self._bucket(table)).distinct().collect()
        }
        return [folder for folder in folders if _get_bucket(folder) in bucket_ids]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        data_schema = self.tables.get(table.name, table).schema
        if data_schema is None:
            raise LookupError(f"Nothing has been written to {self.root}/{table.name}.")
        schema = (
            f"{data_schema}{', _deleted boolean' if table.key else ''}, batch_id int"
        )
        if not folders:
            empty_array = F.array().cast(f"array<struct<{schema}>>")
            return self.spark.range(0).select(F.inline(empty_array)).limit(0)
        base_path = f"{self.root}/{table.name}"
        reader = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .format("parquet")
        )
        if table.as_csv:
            reader = reader.options(**csv_files.READ_OPTIONS).format("csv")
        df = reader.load([f"{base_path}/{folder}" for folder in folders])
        return df.drop("attempt_id", "bucket_id")


@dataclass
class Batch(Snapshot):
    """An in-progress batch. It can read its own writes, which others see only after `commit`.

    `state` carries over to the next batch, while `notes` holds metadata for this batch only. A
    batch may modify each key of a keyed table once, and may write to different tables concurrently.
    """

    notes: dict[str, Any] = field(default_factory=dict)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an unkeyed table."""
        if table.schema is None:
            stored_dtypes = (
                self._scan(table, []).drop("batch_id").dtypes if self.has(table) else []
            )
            table = replace(table, schema=to_ddl(dict(stored_dtypes + df.dtypes)))
        self._add(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        self._add(table, df.withColumn("_deleted", F.lit(False)))

    def delete(self, table: Table, df: DataFrame) -> None:
        """Delete the keys in `df` by writing tombstones."""
        self._add(table, df.select(*table.key, F.lit(True).alias("_deleted")))

    def sync(self, table: Table, df: DataFrame, among: DataFrame | None = None) -> None:
        """Replace the rows of a keyed table that match `among` with `df`.

        Only the changes are written: inserts, updates and deletes.
        """
        values = F.struct(*[name for name in df.columns if name not in table.key])
        source_df = df.select(*table.key, values.alias("wanted"))
        target_df = self.read(table, among).select(*table.key, values.alias("stored"))
        changes_df = (
            source_df.join(target_df, list(table.key), "full")
            .filter(~F.equal_null("wanted", "stored"))
            .select(*table.key, "wanted.*", F.isnull("wanted").alias("_deleted"))
        )
        self._add(table, changes_df)

    def withdraw(self, table: Table, df: DataFrame) -> None:
        """Delete the rows of an unkeyed table that match a row in `df`.

        Only batches containing a match are rewritten, each under its original batch number.
        """
        matched_df = lookup_join(self.read_batches(table), df, df.columns, "left_semi")
        for (number,) in matched_df.select("batch_id").distinct().collect():
            folders = self.folders[table.name]
            stale = [name for name in folders if name.startswith(f"batch_id={number}/")]
            remaining_df = lookup_join(
                self._scan(table, stale), df, df.columns, "left_anti"
            )
            rewritten = self._write(table, remaining_df.drop("batch_id"), number)
            self.folders[table.name] = [
                name for name in folders if name not in stale
            ] + rewritten

    def written(self, table: Table) -> DataFrame:
        """Return the rows this batch has written to a table, excluding tombstones."""
        prefix = f"batch_id={self.number}/"
        folders = [
            name for name in self.folders.get(table.name, []) if name.startswith(prefix)
        ]
        df = self._scan(table, folders)
        if table.key:
            df = df.filter(~F.col("_deleted"))
        return df.drop("batch_id", "_deleted")

    def commit(self) -> None:
        """Atomically publish this batch's writes and state."""
        record = {
            "number": self.number,
            "state": self.state,
            "notes": self.notes,
            "tables": [asdict(table) for table in self.tables.values()],
            "folders": self.folders,
            "buckets": self.buckets,
        }
        commit_path = f"{self.root}/commits/{self.number:010d}.json"
        write_atomically(self.spark, commit_path, json.dumps(record, indent=2))

    def _add(self, table: Table, df: DataFrame) -> None:
        folders = self.folders.get(table.name, [])
        counts = Counter(map(_get_bucket, folders))
        to_compact = [
            folder for folder in folders if counts[_get_bucket(folder)] >= COMPACT_AT
        ]
        if to_compact and (table.key or table.compacted):
            current_df = replace(self, folders={table.name: to_compact}).read(table)
            if table.key:
                current_df = current_df.withColumn("_deleted", F.lit(False))
            folders = sorted({*folders} - {*to_compact}) + self._write(
                table, current_df, self.number - 1
            )
        self.folders[table.name] = folders + self._write(table, df, self.number)
        self.tables[table.name] = replace(table, bucket_by=self._bucket_by(table))

    def _write(self, table: Table, df: DataFrame, number: int) -> list[str]:
        folder = f"batch_id={number}/attempt_id={uuid4()}"
        path = f"{self.root}/{table.name}/{folder}"
        if self._bucket_by(table):
            bucketed_df = df.withColumn("bucket_id", self._bucket(table))
            if self.buckets > FILES_PER_TASK:
                bucketed_df = bucketed_df.hint("rebalance", "bucket_id")
            bucketed_df.write.partitionBy("bucket_id").parquet(path, compression="zstd")
            return [
                f"{folder}/{name}"
                for name in list_child_names(self.spark, path, "bucket_id=")
            ]
        if table.as_csv:
            csv_files.write_csv(df, path)
        else:
            df.write.parquet(path, compression="zstd")
        return [folder]


@dataclass(frozen=True)
class BatchStore:
    """The tables and commit log under one job's output root.

    The first commit fixes the number of `buckets`. Merges are cheapest when there are more buckets
    than keys in a batch, as long as each bucket is large enough to avoid small files.
    """

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS

    def latest(self) -> Snapshot:
        """Return the latest snapshot (empty on a first run). Raise if its commit is corrupt."""
        commit_path = find_last_match(self.spark, f"{self.root}/commits/*.json")
        if commit_path is None:
            return Snapshot(self.spark, self.root, buckets=self.buckets)
        try:
            record = json.loads(read_text(self.spark, commit_path))
            return Snapshot(
                self.spark,
                self.root,
                int(record["number"]),
                dict(record["state"]),
                dict(record["folders"]),
                {table["name"]: Table(**table) for table in record["tables"]},
                int(record.get("buckets", self.buckets)),
            )
        except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
            raise UnreadableState(
                f"Cannot read the commit record {commit_path}."
            ) from error

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of a table."""
        return self.latest().read(table)

    def history(self, state: str = "", notes: str = "") -> DataFrame:
        """Return one row per commit, with its `number` and the declared state and notes fields."""
        schema = f"number int, state struct<{state}>, notes struct<{notes}>"
        commits_df = self.spark.read.text(
            f"{self.root}/commits", wholetext=True, pathGlobFilter="*.json"
        )
        parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
        return commits_df.select(parsed.alias("record")).select("record.*")

    def begin(self) -> Batch:
        """Start a new batch from the latest commit."""
        snapshot = self.latest()
        return Batch(**vars(replace(snapshot, number=snapshot.number + 1)))


def _resolve_current_rows(table: Table, folders: list[str], df: DataFrame) -> DataFrame:
    """Return the rows read from `folders` that no later batch has replaced or deleted."""
    if table.key:
        if len(folders) > len(set(map(_get_bucket, folders))):
            df = latest_per_key(df, table.key, ["batch_id"])
        df = df.filter(~F.col("_deleted")).drop("_deleted")
    return df.drop("batch_id")


def _get_bucket(folder: str) -> str:
    """Return the folder's bucket ID, or an empty string if the table is not bucketed."""
    return folder.partition("/bucket_id=")[2]
