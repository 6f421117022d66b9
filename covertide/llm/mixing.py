"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a token budget, which is first filled with complete epochs over the source. For the
remainder, each document is assigned an exponentially distributed key divided by its quality weight
(Efraimidis and Spirakis, 2006), and documents are selected in key order until their cumulative size
reaches the budget.

The sampling plan for a source is just an epoch count and a cutoff key. Keys are derived from a
hash, so the mix is deterministic and is applied by joining the small plan table to the corpus.
Everything runs in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertide.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    count_matches,
    pack_row,
    text_or_empty,
)
from covertide.llm.prefix_sums import range_partition, with_exclusive_prefix_sum
from covertide.operators.joins import lookup_join
from covertide.storage.scratch import materialize

MIN_QUALITY = 1e-9

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(sources_df, weights_df, ["source"], nulls_equal=True).fillna(
            {"weight": 0.0}
        )

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights to sources round-robin, in code point order with the null source last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned_df = materialize(range_partition(sources_df, order))
        ranked_df = with_exclusive_prefix_sum(
            partitioned_df, "rank", F.lit(1), [], [order]
        )
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        ).drop("rank")

    return add_weights


def word_count() -> Column:
    return count_matches(WORD_PATTERN)


def prose_quality() -> Column:
    """Return a quality weight of at most 1 that penalizes markup and texts under 300 characters."""
    num_chars = F.length(text_or_empty())
    markup_ratio = F.try_divide(count_matches(SYMBOL_PATTERN), num_chars)
    return F.least(num_chars / 300, F.lit(1.0)) / (1 + 50 * markup_ratio)


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: a budget of `total_share` times the corpus size is split by `weights`.

    Each source is capped at `max_epochs` times its size; the excess is redistributed to the others
    by weight. `size` and `quality` return expressions over a document's columns. A null or negative
    size counts as 0, and documents with null, NaN or non-positive quality are sampled last.
    """

    weights: WeightFunction
    total_share: float = 1.0
    max_epochs: float = 2.0
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = prose_quality
    seed: int = 0


def allocate_copies(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Each output row has the document's `size`, its source's `source_size` and `target`, the number
    of `copies`, and their total size as `taken`.

    Documents are never split, so a source misses its target by at most half a document. Null texts
    have size 0, and null is treated as its own source. Rows with the same ID, text and quality get
    the same sampling key: each counts towards the budget, and they are selected or skipped
    together. Empty input produces an empty result.
    """
    keyed_df = materialize(docs_df.select("doc_id", *_build_sampling_columns(config)))
    return _with_copy_counts(keyed_df, _build_sampling_plan(keyed_df, config)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as determined by `allocate_copies`."""
    plan_df = _build_sampling_plan(
        materialize(docs_df.select(*_build_sampling_columns(config))), config
    )
    allocated_df = _with_copy_counts(
        pack_row(docs_df, *_build_sampling_columns(config)), plan_df
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return allocated_df.select("row", exploded_copies).select("row.*")


def _build_sampling_columns(config: MixtureConfig) -> list[Column]:
    quality = F.nanvl(config.quality().cast("double"), F.lit(0.0))
    quality = F.least(F.greatest(quality, F.lit(MIN_QUALITY)), F.lit(1 / MIN_QUALITY))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()), 12
    )
    uniform = (hash_bits + 0.5) / 2.0**52
    return [
        F.col("source").cast("string").alias("source"),
        F.greatest(config.size().cast("bigint"), F.lit(0)).alias("size"),
        quality.alias("quality"),
        (-F.log(uniform) / quality).alias("key"),
    ]


def _build_sampling_plan(keyed_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target, complete `epochs` and cutoff key for the partial epoch."""
    sources_df = keyed_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("slices"),
        F.avg("quality").alias("mean_quality"),
    )
    sources_df = _with_targets(materialize(config.weights(sources_df)), config)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources_df = sources_df.withColumn("epochs", epochs)

    # Use the keys' CDF to partition n documents into √n slices of about √n each.
    key_cdf = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
    key_sizes_df = keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    sliced_df = lookup_join(
        key_sizes_df, sources_df, ["source"], "inner", nulls_equal=True
    ).select(
        *key_sizes_df.columns,
        F.floor(key_cdf * F.col("slices")).alias("slice"),
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    cumulative_df = with_exclusive_prefix_sum(
        sliced_df.filter(F.col("budget") > 0),
        "ahead",
        F.col("size"),
        ["source"],
        ["key"],
    )
    selected_df = cumulative_df.filter(
        F.col("ahead") + F.col("size") / 2 < F.col("budget")
    )
    cutoffs_df = selected_df.groupBy("source").agg(F.max("key").alias("cutoff"))
    plan_df = lookup_join(sources_df, cutoffs_df, ["source"], nulls_equal=True)
    return materialize(
        plan_df.select("source", "source_size", "target", "epochs", "cutoff")
    )


def _with_targets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `target` sizes by water-filling, redistributing the excess of capped sources by weight."""
    max_size = F.col("source_size") * float(config.max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= max_size
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        remaining_budget = (
            config.total_share * total_size - config.max_epochs * capped_size
        )
        if remaining_budget / float(uncapped_weight) <= size_per_weight:
            break
        size_per_weight = remaining_budget / float(uncapped_weight)
    return sources_df.withColumn(
        "target", F.least(F.col("weight") * size_per_weight, max_size)
    )


def _with_copy_counts(keyed_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    extra_copy = F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    joined_df = lookup_join(keyed_df, plan_df, ["source"], "inner", nulls_equal=True)
    return joined_df.withColumn("copies", F.col("epochs") + extra_copy)
