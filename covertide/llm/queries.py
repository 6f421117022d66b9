"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.llm.bpe import encode_and_decode
from covertide.llm.bpe_model import BpeModel
from covertide.llm.duplicate_lines import deduplicate_lines
from covertide.llm.license_templates import BASE_PHRASES, TEMPLATES
from covertide.llm.licenses import scan_licenses
from covertide.llm.mixing import MixtureConfig, allocate_copies, cycled_weights
from covertide.llm.near_duplicates import MinMaxHash, find_near_duplicates
from covertide.llm.nearest_neighbours import nearest_neighbours
from covertide.llm.personal_data import find_personal_data
from covertide.llm.quality import COUNT_COLUMNS, assess_quality
from covertide.llm.repeated_spans import remove_repeated_spans
from covertide.llm.token_counts import UnigramModel, count_tokens

TRAINING_MIXTURE = MixtureConfig(
    cycled_weights([5, 2, 1]), total_share=1.5, max_epochs=2
)
BASE_PII_KINDS = ("email", "ip", "card", "phone")
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of `filename` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fences of its language and source."""
    results = assess_quality(read_documents(spark, data_dir))
    return results.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_signals").alias("failed_signals"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; return counts and a digest of each remaining text."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_spans(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_removed"),
        _size_as_bigint("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    hasher = MinMaxHash(shingle_words=4, threshold=0.8)
    components = find_near_duplicates(read_documents(spark, data_dir), hasher)
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def duplicate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    allocations = allocate_copies(read_documents(spark, data_dir), TRAINING_MIXTURE)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), count=5
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the unigram model."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), model)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact base phrase matches."""
    base_template_ids = [TEMPLATES.index(template) for template in BASE_PHRASES]
    matches = F.col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(base_template_ids) & match["exact"],
    )

    def format_labels(match_array: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(match_array["label"])))

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size_as_bigint(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.concat_ws(",", formatted)

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _size_as_bigint(filter_spans(kind)).alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    model = BpeModel.from_file(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = encode_and_decode(read_documents(spark, data_dir), model)
    return with_digests(encoded).drop("packed_ids")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add token id and text digests to the output of `encode_and_decode`, and drop `decoded`."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def _size_as_bigint(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")
