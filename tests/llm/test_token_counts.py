from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from covertide.llm.queries import PIECES_FILE, token_totals, resolve_tokenizer_path
from covertide.llm.token_counts import PieceCounter, UnigramModel, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(resolve_tokenizer_path(PIECES_FILE))


@pytest.fixture(scope="module")
def unigram_file(model, tmp_path_factory):
    """Write the model's pieces and scores to a SentencePiece unigram file and return its path."""
    proto = ModelProto.FromString(model.normalizer)
    scores = dict(model.pieces)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = scores.get(piece.piece, 0.0)
    path = tmp_path_factory.mktemp("tokenizer") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_counts_match_sentencepiece(spark, small_dir, unigram_file, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        " a   b ▁ <s>",
        "ab" * 20_000,
        generate_text(1, 20_000),
    ]
    encoder = SentencePieceProcessor(model_file=unigram_file)
    result = token_totals(spark, write_corpus(create_corpus_df(spark, texts), tmp_path))
    assert collect_sorted_rows(result) == [
        (doc_id, len(encoder.encode(text or ""))) for doc_id, text in enumerate(texts)
    ]


def test_loading_unigram_file_preserves_scores(model, unigram_file):
    assert UnigramModel.from_sentencepiece(unigram_file).pieces == model.pieces


def test_counts_approximate_source_bpe_tokenizer(model, small_dir):
    texts = read_sample_texts(small_dir)
    bpe_count = sum(
        map(len, SentencePieceProcessor(model_proto=model.normalizer).encode(texts))
    )
    assert sum(map(PieceCounter(model).count, texts)) == pytest.approx(
        bpe_count, rel=0.05
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    scores=st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-3, -1), min_size=1
    ),
    texts=st.lists(st.text("ab é", min_size=1, max_size=12), min_size=8),
)
def test_ties_and_consecutive_unknown_tokens_match_tokenizers_library(
    model, scores, texts
):
    pieces = [(piece, float(score)) for piece, score in scores.items()]
    counter = PieceCounter(replace(model, pieces=pieces, byte_fallback=False))
    reference_model = Unigram([("<unk>", 0.0), *pieces], unk_id=0)
    for text in texts:
        assert counter.count(text) == len(
            reference_model.tokenize(f" {text}".replace(" ", "▁"))
        )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_table(
    spark, model
):
    docs = with_conflicting_columns(
        create_corpus_df(spark, [(1, "the"), (1, "the"), (None, None)])
    )
    assert collect_sorted_rows(count_tokens(docs, model)) == [(1, 1), (1, 1), (None, 0)]
    assert count_tokens(create_corpus_df(spark, []), model).isEmpty()
