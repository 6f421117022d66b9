"""File stream readers and a runner that commits each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from covertide import schemas
from covertide.operators.joins import union_all
from covertide.sources import csv_files
from covertide.sources.feeds import as_feed_files
from covertide.storage.batches import Batch, BatchStore, UnreadableState
from covertide.storage.files import MAX_WHOLE_FILE_BYTES, enforce_max_file_size


def read_source_stream(
    spark: SparkSession,
    source: str,
    path: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a source's raw rows from the files under `path`, including subfolders."""
    columns = schemas.get_raw_columns(source)
    reader = _build_stream_reader(spark, files_per_batch)
    if file_format == "parquet":
        return reader.schema(schemas.to_ddl(columns)).parquet(path)
    string_schema = schemas.to_ddl(dict.fromkeys(columns, "string"))
    raw_df = reader.options(**csv_files.READ_OPTIONS).csv(path, string_schema)
    return csv_files.cast_columns(raw_df, columns)


def read_sender_files(
    spark: SparkSession,
    path: str,
    feeds: Sequence[str],
    files_per_batch: int | None = None,
    max_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream the files under `<path>/<feed>` as `(file_id, feed, csv_text)` rows.

    Each file is read verbatim, including its header, and its path is used as the ID. A file larger
    than `max_bytes` fails the stream before it is read, so no records are skipped.
    """

    def read_feed(feed: str) -> DataFrame:
        df = _build_stream_reader(spark, files_per_batch).text(
            f"{path}/{feed}", wholetext=True
        )
        return as_feed_files(enforce_max_file_size(df, max_bytes), feed)

    return union_all(map(read_feed, feeds))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams so they share micro-batches, nesting each in a struct column named after it."""
    return union_all(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def demultiplex_batch(df: DataFrame) -> dict[str, DataFrame]:
    """Split a micro-batch from `multiplex_streams` into one DataFrame per input stream."""
    return {
        name: df.filter(F.isnotnull(name)).select(f"{name}.*") for name in df.columns
    }


def start_job(
    stream_df: DataFrame,
    store: BatchStore,
    process_batch: Callable[[Batch, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with `process_batch` and commits it to the store.

    `every` is the trigger interval, such as `'1 minute'`; if omitted, the query processes the
    available data and stops. The checkpoint is kept under the store's root. Spark replays a
    micro-batch if it fails between the store's commit and its own. Each commit records its
    micro-batch ID, so the replay is a no-op.
    """

    def on_micro_batch(df: DataFrame, batch_id: int) -> None:
        batch = store.begin()
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_committed_id = batch.state.get("micro_batch", -1)
        if (
            batch_id < last_committed_id
            or batch.state.get("stream", query_id) != query_id
        ):
            raise UnreadableState(
                f"The checkpoint in {store.root} doesn't belong to its tables."
            )
        if batch_id == last_committed_id:
            return
        process_batch(batch, df)
        batch.state.update(stream=query_id, micro_batch=batch_id)
        batch.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_micro_batch)
        .start()
    )
