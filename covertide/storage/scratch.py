"""Materialized intermediate results that survive executor loss.

They are stored in the shared folder configured by `spark.checkpoint.dir`.
"""

import logging
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from covertide.storage.files import resolve_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="covertide-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return the folder for a job's logs and tables. If unset, warn and use a new scratch path."""
    if output_folder:
        return output_folder
    folder = new_scratch_folder(spark, prefix)
    logging.getLogger("covertide").warning(
        "No output folder was given; writing to %s", folder
    )
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to truncate its lineage.

    A written table gives the optimizer accurate size statistics. `checkpoint()` would keep the
    original plan's estimate, which grows without bound across iterative joins.
    """
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_folder(rows.sparkSession, "step")
    )


class Workspace:
    """Context manager for a multi-step job's scratch tables, which are deleted on exit.

    A step's shuffle files are no longer needed once its table is written, so eager shuffle cleanup
    is enabled. Peak shuffle disk usage is then that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_folder(spark, "work")

    def __enter__(self) -> "Workspace":
        self._cleanup_before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP, self._cleanup_before)
        fs, path = resolve_path(self.spark, self._folder)
        fs.delete(path, True)

    def table(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame until the context exits. `options` go to the Parquet writer."""
        return _write_and_read(
            self.spark, rows, f"{self._folder}/{uuid4().hex}", options
        )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains readable after the context exits."""
        return materialize(rows)


@contextmanager
def parked(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back in the `spark` session and delete it on exit."""
    with Workspace(spark) as workspace:
        yield workspace.table(rows)


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
