"""Quality filtering with thresholds learnt from the corpus, per language and source.

Typical word length and amount of markup vary between languages and sources, so no fixed cutoff
suits them all. Each signal is summarised per group in a DDSketch (Masson, Rim and Lee, VLDB 2019),
a histogram with logarithmic buckets. Sketches merge by adding counts, so they combine before the
shuffle, roll up from sources to languages, support incremental updates, and give the same
quantiles regardless of partitioning. Outlier bounds (Tukey fences) derived from the quartiles are
then joined back to the documents. Everything runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.llm.documents import (
    DOC_KEY_COLUMNS,
    SYMBOL_PATTERN,
    WORD_PATTERN,
    count_matches,
    document_key,
    join_by_document_key,
    pack_row,
    text_or_empty,
)
from covertide.operators.joins import lookup_join
from covertide.storage.scratch import materialize

GROUP = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Buckets grow by 2%, which bounds the relative error of every quantile at 1%.
BUCKET_RATIO = 1.02
SMALLEST_VALUE = 1e-3
POSITION_BITS = 30


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if `two_sided`, for low ones too.

    `least_spread` is a lower bound on the interquartile range. Without it, a single symbol would
    reject a document in a group where most have none.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two base rules and the adaptive fences fitted to documents that pass them.

    Fences lie `fence_spreads` interquartile ranges outside the quartiles. A source with fewer than
    `min_documents` in a language falls back to the language's fences, and a language below that
    minimum falls back to the corpus-wide fences.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS
    fence_spreads: float = 3.0
    min_documents: int = 100

    def base_failed(self) -> Column:
        word_count = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        return (word_count < self.min_words) | is_repetitive


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the counts, `base_failed`, `failed_signals` and `kept` for each input row.

    A null or empty text has no words and fails the base rules. A null language or source forms its
    own group. Ids are ignored, and duplicate rows are each counted and evaluated. A value exactly
    on a fence passes. Empty input produces an empty result.
    """
    counts = materialize(measure(docs))
    return apply_quality_fences(
        counts, materialize(fences(sketch(counts, rules), rules)), rules
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the unmodified input rows that pass `assess_quality`."""
    rejected_keys = (
        assess_quality(docs, rules)
        .filter(~F.col("kept"))
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return join_by_document_key(
        pack_row(docs, *document_key(*GROUP)), rejected_keys, "left_anti"
    ).select("row.*")


def measure(docs: DataFrame) -> DataFrame:
    """Count words, word characters, symbols, lines, duplicate lines and repeated words.

    Only lines that contain a word are counted, and a line is a duplicate if it equals an earlier
    one. A word is repeated if it belongs to a trigram that occurs more than once in the text.
    """
    key_columns = ["doc_id", *GROUP, *DOC_KEY_COLUMNS]
    tokenized = docs.select(
        "doc_id",
        *GROUP,
        *document_key(*GROUP),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        count_matches(SYMBOL_PATTERN).alias("n_symbols"),
    )
    repeated_positions = F.flatten(
        F.transform("repeats", lambda start: F.sequence(start, start + 2))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    return _with_repeated_trigrams(tokenized).select(
        *key_columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def sketch(counts: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Count documents per language, source, signal and bucket. Sketches can be merged by union."""

    def bucketize(signal: QualitySignal) -> Column:
        log_value = F.log(F.greatest(signal.value(), F.lit(SMALLEST_VALUE))) / log(
            BUCKET_RATIO
        )
        return F.struct(
            F.lit(signal.name).alias("signal"), F.ceil(log_value).alias("bucket")
        )

    signal_buckets = F.inline(F.array(*map(bucketize, rules.signals)))
    eligible = counts.filter(~rules.base_failed()).select(*GROUP, signal_buckets)
    return eligible.groupBy(*GROUP, "signal", "bucket").agg(
        F.count("*").alias("documents")
    )


def fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return a `fences` map from signal to `low` and `high` bounds for each language and source."""
    scoped = sketches.withColumn("scope", F.explode(_grouping_scopes()))
    merged = scoped.groupBy("scope", "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )

    # A sketch has at most a few hundred buckets, regardless of the number of documents.
    sketch_window = Window.partitionBy("scope", "signal")
    cumulative_count = F.sum("documents").over(sketch_window.orderBy("bucket"))
    cdf = merged.withColumn(
        "share", cumulative_count / F.sum("documents").over(sketch_window)
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("share") >= probability, F.col("bucket")))
        return F.pow(F.lit(BUCKET_RATIO), bucket) * 2 / (1 + BUCKET_RATIO)

    min_iqrs = F.create_map(
        *(F.lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )
    q1 = estimate_quantile(0.25)
    q3 = estimate_quantile(0.75)
    margin = rules.fence_spreads * F.greatest(q3 - q1, min_iqrs[F.col("signal")])
    fence = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    scope_fences = (
        cdf.groupBy("scope", "signal")
        .agg(fence.alias("fence"), F.sum("documents").alias("documents"))
        .filter(
            (F.col("documents") >= rules.min_documents) | (F.col("scope.detail") == 0)
        )
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "fence"))).alias(
                "fences"
            )
        )
    )
    candidates = lookup_join(
        scoped.select(*GROUP, "scope").distinct(), scope_fences, ["scope"], "inner"
    )
    return candidates.groupBy(*GROUP).agg(
        F.max_by("fences", "scope.detail").alias("fences")
    )


def apply_quality_fences(
    counts: DataFrame, group_fences: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check document counts against `fences`. Groups without fences use only the base rules."""

    def flag_outlier(signal: QualitySignal) -> Column:
        value = signal.value()
        fence = F.col("fences")[signal.name]
        is_outlier = (value > fence["high"]) | (
            (value < fence["low"]) & F.lit(signal.two_sided)
        )
        return F.when(is_outlier, signal.name)

    failed_signals = F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    return lookup_join(counts, group_fences, GROUP, nulls_equal=True).select(
        *counts.columns,
        rules.base_failed().alias("base_failed"),
        failed_signals.alias("failed_signals"),
        (~rules.base_failed() & (F.size(failed_signals) == 0)).alias("kept"),
    )


def _grouping_scopes() -> Column:
    """Return a row's rollup scopes: the corpus, its language, and its language and source."""

    def build_scope(level: int) -> Column:
        keys = [
            F.when(F.lit(i < level), F.col(key)).alias(key)
            for i, key in enumerate(GROUP)
        ]
        return F.struct(F.lit(level).alias("detail"), *keys)

    return F.array(*map(build_scope, range(len(GROUP) + 1)))


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add `repeats`, the start positions of the trigrams in `words` that occur more than once.

    Sorting within the row makes equal trigrams adjacent without a shuffle. They are first sorted as
    integers, with the hash in the high bits and the position in the low bits; the few with equal
    hashes are then sorted as text.
    """
    position_mask = (1 << POSITION_BITS) - 1

    def get_trigram(start: Column) -> list[Column]:
        return [
            F.get("words", start),
            F.get("words", start + 1),
            F.get("words", start + 2),
        ]

    def encode_trigram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), POSITION_BITS).bitwiseOR(
            start
        )

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("at")
        )

    def find_adjacent_duplicates(
        array_col: str, is_equal: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            array_col,
            lambda item, i: is_equal(item, F.get(array_col, i - 1))
            | is_equal(item, F.get(array_col, i + 1)),
        )

    # The last two trigrams are incomplete, so they never match another.
    candidates = find_adjacent_duplicates(
        "codes", lambda a, b: F.shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0
    )
    return (
        tokenized.withColumn(
            "codes", F.sort_array(F.transform("words", encode_trigram))
        )
        .withColumn("suspects", F.sort_array(F.transform(candidates, decode_trigram)))
        .withColumn(
            "repeats",
            find_adjacent_duplicates("suspects", lambda a, b: a["run"] == b["run"])[
                "at"
            ],
        )
    )
