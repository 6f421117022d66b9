"""Shared helpers for corpus operators: word patterns, document keys and joins on those keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.operators.ranking import top_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
DOC_KEY_COLUMNS = ["doc_order", "doc_variant"]
DOC_KEY_SCHEMA = "doc_order bigint, doc_variant int"


def text_or_empty() -> Column:
    """Return the document text, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8, which Python would reject, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and sanitized `text` that row-wise operators need."""
    return docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))


def count_matches(pattern: str) -> Column:
    """Count the matches of a regex in the document text."""
    return F.regexp_count(text_or_empty(), F.lit(pattern)).cast("bigint")


def document_key(*extra_columns: str) -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions, which identify and order documents.

    Documents are ordered by id, with null ids last. Different texts that share an id are distinct
    documents. In both cases a hash breaks ties. Rows with the same id, text and `extra_columns`
    are the same document.
    """
    fallback_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + (1 << 62)
    extra_hash_inputs = [F.to_json(F.struct(*extra_columns))] if extra_columns else []
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), fallback_id).alias("doc_order"),
        F.hash(text_or_empty(), *extra_hash_inputs).alias("doc_variant"),
    ]


def pack_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def join_by_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents on `DOC_KEY_COLUMNS` to a table with at most one row per document.

    `results` grows with the corpus, so it isn't broadcast. A shuffle hash join avoids sorting the
    document texts.
    """
    return lookup_join(docs, results.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one `row` per document with its key, breaking ties on the non-text columns."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return top_per_group(
        pack_row(docs, *document_key()), DOC_KEY_COLUMNS, [tiebreaker], 1
    ).drop("rank")
