from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from covertide.llm.queries import BPE_FILE, resolve_tokenizer_path
from covertide.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def documents(spark, rows):
    return create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_texts = {doc_id: generate_text(doc_id, 120, 30) for doc_id in range(20)}
    dirty_texts = {
        20: generate_text(20, 120).replace(" ", " | "),
        21: clean_texts[0],
        22: generate_text(22, 60) + "\n" + clean_texts[1].split("\n")[0].upper(),
        # This near-duplicate is wrapped differently, so it shares no lines with the original.
        23: generate_text(2, 118, 7),
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        *enumerate(EDGE_CASE_TEXTS, 30),
        (3, clean_texts[3]),
    ]
    docs = input_docs = with_conflicting_columns(documents(spark, rows))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    assert set(dict(stage_outputs["quality_rules"])) == {*clean_texts, 21, 22, 23}
    expected_texts = clean_texts | {22: generate_text(22, 60)}
    assert stage_outputs["line_dedup"] == sorted(
        [*expected_texts.items(), (3, clean_texts[3]), (23, dirty_texts[23])]
    )
    assert stage_outputs["near_dedup"] == list(expected_texts.items())
    copy_counts = Counter(stage_outputs["source_mixing"])
    assert set(copy_counts) == set(expected_texts.items()) and set(
        copy_counts.values()
    ) == {1, 2}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert collect_sorted_rows(encoded, "doc_id", "packed_ids", "decoded_sha256") == [
        (
            doc_id,
            np.array(tokenizer.encode(text).ids, "<u4").tobytes(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in stage_outputs["source_mixing"]
    ]


def test_fully_removes_near_duplicate_with_edited_lines(spark):
    def edit_alternate_lines(text: str) -> str:
        lines = [line.split() for line in text.split("\n")]
        for words in lines[::2]:
            words[7] = "other"
        return "\n".join(map(" ".join, lines))

    originals = [(doc_id, generate_text(doc_id, 120, 20)) for doc_id in range(20)]
    docs = documents(
        spark,
        [
            *originals,
            *((100 + doc_id, edit_alternate_lines(text)) for doc_id, text in originals),
        ],
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        docs = materialize(stage(spark, docs, ""))
    assert collect_sorted_rows(docs, "doc_id", "text") == originals


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(documents(spark, EDGE_CASE_TEXTS), tmp_path)
    )
    assert result.isEmpty() and "n_tokens" in result.columns
