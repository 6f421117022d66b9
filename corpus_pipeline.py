"""Pipeline that turns raw documents into token ids for a training data mixture.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema. Each stage's output is materialized as Parquet and read
back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.llm import queries
from covertide.llm.bpe import encode_and_decode
from covertide.llm.bpe_model import BpeModel
from covertide.llm.duplicate_lines import drop_duplicate_lines
from covertide.llm.mixing import mix_sources
from covertide.llm.near_duplicates import MinMaxHash, drop_near_duplicates
from covertide.llm.quality import filter_quality
from covertide.storage.scratch import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no lines left."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, MinMaxHash(shingle_words=5, threshold=0.8))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Upsampled documents appear as repeated rows."""
    return mix_sources(docs, queries.TRAINING_MIXTURE)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, producing a digest that verifies the round trip."""
    model = BpeModel.from_file(queries.resolve_tokenizer_path(queries.BPE_FILE))
    return queries.with_digests(encode_and_decode(docs, model))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
