"""Small-file I/O through the Hadoop FileSystem API, which supports any URI Spark can read."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_WHOLE_FILE_BYTES = 256 << 20


def resolve_path(spark: SparkSession, uri: str):
    """Return the Hadoop `FileSystem` and `Path` for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, path = resolve_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_child_names(spark: SparkSession, uri: str, prefix: str) -> list[str]:
    """Return the sorted names of the folder's entries that start with `prefix`."""
    fs, path = resolve_path(spark, uri)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, uri: str) -> str:
    """Read one small UTF-8 file."""
    fs, path = resolve_path(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_whole_files(
    spark: SparkSession, uri: str, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each text file as one `value`. Raise an error naming a file too large for one task."""
    sizes_df = spark.read.format("binaryFile").load(uri).select("path", "length")
    if oversized := sizes_df.filter(F.col("length") > max_bytes).first():
        raise ValueError(
            f"{oversized.path} has {oversized.length} bytes; the most is {max_bytes}."
        )
    return spark.read.text(uri, wholetext=True)


def enforce_max_file_size(
    df: DataFrame, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Fail a batch or streaming scan if a file exceeds `max_bytes`, reporting the file's path.

    The predicate uses only file metadata, so Spark evaluates it before any task opens the file.
    """
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    error_message = F.format_string(
        f"%s has %d bytes; the most is {max_bytes}.", path, size
    )
    return df.filter(F.assert_true(size <= max_bytes, error_message).isNull())


def write_atomically(spark: SparkSession, uri: str, content: str | bytes) -> None:
    """Write a small file atomically by renaming a temporary file. The target must not exist."""
    fs, path = resolve_path(spark, uri)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode("utf-8") if isinstance(content, str) else content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(uri)
