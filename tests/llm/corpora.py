"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank key size kept slice bucket node component digest lines words duplicates copies "
    "n_words doc_order doc_variant quality target spans matches lone a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "\n\n",
    "é€😀 \u00a0\u2028 İ K",
    "\x00\x1c a\x85b",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate a text of random words that is distinct for each seed."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def add_typos(text: str, seed: int, num_typos: int) -> str:
    """Return the text with `num_typos` randomly chosen letters replaced."""
    rng, chars = random.Random(seed), list(text)
    for position in rng.sample(
        [i for i, char in enumerate(text) if char.isalpha()], num_typos
    ):
        chars[position] = rng.choice(
            string.ascii_lowercase.replace(chars[position], "")
        )
    return "".join(chars)


def create_corpus_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a corpus from texts (IDs assigned by position) or tuples starting with an ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(
        spark, SCHEMA, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    passthrough_rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert passthrough_rows == [tuple(f"own {name}" for name in CONFLICTING_COLUMNS)]


def read_sample_texts(data_dir: str) -> list[str]:
    """Read the texts from a sample data directory, ordered by document ID."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write_corpus(docs: DataFrame, tmp_path) -> str:
    """Write the documents as Parquet and return the data directory."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
