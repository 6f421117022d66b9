"""Detect license notices using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template's words with
the highest inverse document frequency (IDF) are indexed as (template, position) postings. In the
second pass, every indexed word in a document votes for the offset where its template would start.
Offsets with multiple votes are verified against the template's key phrases.

The index size depends only on the templates, and the index is embedded in the query plan. Texts
are never shuffled, and everything runs in the JVM.
"""

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertide.llm.documents import text_or_empty
from covertide.llm.license_templates import TEMPLATES, LicenseTemplate
from covertide.operators.hints import with_expensive_column

# Matches digits, lowercase letters and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates and match thresholds for a license scan.

    Up to `rare_words` of each template's rarest words are indexed, and two of them must occur the
    same distance apart as in the template. A match may extend by `slack` times the template length
    on either side, and must contain at least `min_score` of the template's words, weighted by IDF.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    rare_words: int = 6
    slack: float = 0.2
    min_score: float = 0.7


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words` and license `matches`, sorted by start, for each input row.

    A match has the `template` index and `label`, a zero-based `start` word offset, a `score` from 0
    to 1, and an `exact` flag for word-for-word matches. All matches are listed, even overlapping
    ones. Only A-Z are lowercased. A null or empty text has no words and no matches. Rows are
    scanned individually, so null and duplicate ids pass through. Empty input gives an empty result.
    """
    template_words = [tokenize_template(template.text) for template in config.templates]
    if not template_words or min(map(len, template_words)) < 2 or config.rare_words < 2:
        raise ValueError(
            "Postings are intersected: every template needs two indexed words."
        )
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    doc_words = F.regexp_extract_all(lowercase_text, F.lit(LICENSE_WORD_PATTERN), 0)
    tokenized_df = docs.select("doc_id", doc_words.alias("words"))
    idf = _inverse_document_frequencies(
        tokenized_df, sorted({w for words in template_words for w in words})
    )

    votes = _collect_alignment_votes(
        _build_inverted_index(template_words, idf, config.rare_words),
        len(template_words),
    )
    candidates = F.array_distinct(
        F.filter("votes", lambda vote, i: vote == F.get("votes", i + 1))
    )
    template_structs = F.array(
        *(
            _build_template_struct(template, idf, config.slack)
            for template in config.templates
        )
    )
    passages = F.transform(
        candidates,
        lambda vote: _extract_candidate_passage(
            vote, template_structs, len(template_words)
        ),
    )
    scored_matches = F.transform(F.filter(passages, _has_key_phrases), _score_match)
    matches = F.filter(scored_matches, lambda match: match["score"] >= config.min_score)
    matches_df = with_expensive_column(
        tokenized_df.withColumn("votes", votes), "matches", matches
    )
    return matches_df.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), "matches"
    )


def tokenize_template(text: str) -> list[str]:
    """Split a template into words using the same tokenization as for documents."""
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _inverse_document_frequencies(
    tokenized_df: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. Collects one row per word to the driver."""
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so the empty string is a safe sentinel for counting documents.
    words_df = tokenized_df.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + log((1 + doc_freq[""]) / (1 + doc_freq[word])) for word in vocabulary
    }


def _build_inverted_index(
    template_words: list[list[str]], idf: Mapping[str, float], max_words: int
) -> dict[str, list[tuple[int, int]]]:
    """Map words to (template index, position) postings.

    Indexes the rarer half of each template's words: at least two and at most `max_words`.
    """
    postings = defaultdict(list)
    for template_idx, words in enumerate(template_words):
        by_rarity = sorted(
            range(len(words)), key=lambda pos: (-idf[words[pos]], -len(words[pos]))
        )
        for pos in by_rarity[: min(max_words, max(2, len(words) // 2))]:
            postings[words[pos]].append((template_idx, pos))
    return postings


def _collect_alignment_votes(
    postings: Mapping[str, list[tuple[int, int]]], num_templates: int
) -> Column:
    """Return a document's sorted votes, each encoded as start * num_templates + template index."""
    offsets = {
        word: [t - pos * num_templates for t, pos in entries]
        for word, entries in postings.items()
    }
    index = F.map_from_arrays(
        _array_literal(offsets, "string"),
        F.array(*(_array_literal(entries, "bigint") for entries in offsets.values())),
    )

    def encode_votes(word: Column, pos: Column) -> Column:
        encoded_pos = pos.cast("bigint") * num_templates
        return F.when(
            word.isin(*offsets),
            F.transform(index[word], lambda offset: encoded_pos + offset),
        )

    return F.sort_array(F.flatten(F.array_compact(F.transform("words", encode_votes))))


def _build_template_struct(
    template: LicenseTemplate, idf: Mapping[str, float], slack: float
) -> Column:
    words = tokenize_template(template.text)
    key_phrases = [
        " ".join(tokenize_template(x)) for x in template.key_phrases or [template.text]
    ]
    return F.struct(
        F.lit(template.label).alias("label"),
        _array_literal(words, "string").alias("words"),
        _array_literal([idf[word] for word in words], "double").alias("weights"),
        _array_literal([f" {phrase} " for phrase in key_phrases], "string").alias(
            "key_phrases"
        ),
        F.lit(int(slack * len(words)) if template.key_phrases else 0).alias("slack"),
    )


def _extract_candidate_passage(
    vote: Column, template_structs: Column, num_templates: int
) -> Column:
    """Decode a vote into its template and the document words aligned with it, including slack."""
    template_idx = F.pmod(vote, F.lit(num_templates)).cast("int")
    start = ((vote - template_idx) / num_templates).cast("int")
    template = F.get(template_structs, template_idx)
    last = start + F.size(template["words"]) - 1
    positions = F.sequence(start - template["slack"], last + template["slack"])
    return F.struct(
        template_idx.alias("number"),
        start.alias("start"),
        template.alias("template"),
        F.transform(
            positions, lambda pos: F.coalesce(F.get("words", pos), F.lit(""))
        ).alias("words"),
    )


def _has_key_phrases(passage: Column) -> Column:
    text = F.concat_ws(" ", F.lit(""), passage["words"], F.lit(""))
    return F.forall(
        passage["template"]["key_phrases"], lambda phrase: text.contains(phrase)
    )


def _score_match(passage: Column) -> Column:
    template = passage["template"]
    words = passage["words"]

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

    matched_weights = F.zip_with(
        template["words"],
        template["weights"],
        lambda word, weight: F.when(F.array_contains(words, word), weight).otherwise(
            0.0
        ),
    )
    aligned_words = F.slice(words, template["slack"] + 1, F.size(template["words"]))
    return F.struct(
        passage["number"].alias("template"),
        template["label"].alias("label"),
        F.greatest(passage["start"], F.lit(0)).cast("bigint").alias("start"),
        (sum_weights(matched_weights) / sum_weights(template["weights"])).alias(
            "score"
        ),
        (aligned_words == template["words"]).alias("exact"),
    )


def _array_literal(values: Sequence | Mapping, element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
