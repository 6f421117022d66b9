"""Helpers for running Python batch transformations on the executors."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from covertide.storage.files import write_atomically, resolve_path
from covertide.storage.scratch import new_scratch_folder

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It must yield lists of columns in `schema` order."""
    with _ship_lock:
        _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _freeze_gc_once()

    return df.mapInArrow(process_partition, schema)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) indices of each run of equal values."""
    return pairwise([*np.flatnonzero(flag_run_starts(values)).tolist(), len(values)])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@cache
def _freeze_gc_once() -> None:
    """Freeze live objects once per worker so that GC after each task skips the loaded modules."""
    gc.collect()
    gc.freeze()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return

    def add_to_archive(directory: Traversable, prefix: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    zip_path = f"{new_scratch_folder(spark, 'code')}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        add_to_archive(resources.files("covertide"), "covertide")
    write_atomically(spark, zip_path, buffer.getvalue())
    fs, path = resolve_path(spark, zip_path)
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _shipped_contexts.add(spark.sparkContext)
