"""Build the load's lookup table from JSON objects that map email domains to EINs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.identifiers import clean_ein
from covertide.functions.json_text import (
    is_complete_object,
    parse_json_object,
    get_object_entries,
)
from covertide.functions.text import strip
from covertide.operators.ranking import latest_per_key
from covertide.storage.files import read_whole_files


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as `(file_id, json_text)`. Ids are paths, so later-sorting paths override."""
    return read_whole_files(spark, path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.regexp_replace("value", "\\A\ufeff", "").alias("json_text"),
    )


def build_domain_lookup(files: DataFrame) -> DataFrame:
    """Return one row per trimmed, lowercased `company_domain`, with its cleaned EIN and `file_id`.

    Domains are deduplicated by keeping the last entry, by file and then by position, even if its
    EIN is null: a null acts as a tombstone. Files that aren't one complete JSON object are skipped.
    """
    entries = (
        files.select("file_id", parse_json_object("json_text").alias("parsed"))
        .select(
            "file_id",
            F.posexplode(get_object_entries(F.col("parsed"))).alias(
                "position", "entry"
            ),
        )
        .select(
            F.lower(strip("entry.key")).alias("company_domain"),
            F.col("entry.value").alias("company_ein"),
            "file_id",
            "position",
        )
    )
    return latest_per_key(entries, ["company_domain"], ["file_id", "position"]).select(
        "company_domain", clean_ein("company_ein").alias("company_ein"), "file_id"
    )


def find_unreadable_lookup_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the files `build_domain_lookup` skips, with their `problem` and `extra_columns`."""
    text = F.coalesce(strip("json_text"), F.lit(""))
    problem = (
        F.when(text == "", "empty")
        .when(text.startswith("{"), "broken_object")
        .otherwise("not_an_object")
    )
    skipped = files.filter(~is_complete_object(parse_json_object("json_text")))
    return skipped.select("file_id", problem.alias("problem"), *extra_columns)
