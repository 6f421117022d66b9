import random
from hashlib import sha256
from itertools import islice, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from covertide.llm.bpe import Decoder, Encoder, decode, encode, encode_and_decode
from covertide.llm.bpe_model import BpeModel
from covertide.llm.queries import BPE_FILE, bpe_round_trip, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"  \n\t'lsrea1é!😀\x1c\x85\u00a0\u088f",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def model():
    return BpeModel.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def encoders(model):
    return [Encoder(model, chunk_size) for chunk_size in (1, 5, 9, 1000)]


def unpack_token_ids(chunks) -> list[int]:
    return np.frombuffer(b"".join(chunks), "<u4").tolist()


def test_digests_match_tokenizers_library(spark, small_dir, library, tmp_path):
    long_word = generate_text(1, 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        "a<|endoftext|> b",
        long_word,
        "=" * 30_001,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        contents = [
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        ]
        expected.append(
            (doc_id, len(ids), *(sha256(content).hexdigest() for content in contents))
        )
    assert (
        collect_sorted_rows(
            bpe_round_trip(
                spark, write_corpus(create_corpus_df(spark, texts), tmp_path)
            )
        )
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_token_ids_are_independent_of_chunk_size(encoders, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert all(
        unpack_token_ids(encoder.encode(text)) == expected for encoder in encoders
    )


def test_encoding_matches_library_across_unicode_planes(encoders, library):
    text = "".join(
        f"{chr(x)}'s" for x in range(0, 0x40000, 11) if not 0xD800 <= x < 0xE000
    )
    assert (
        unpack_token_ids(encoders[-1].encode(text))
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    pairs = []
    while len(pairs) < 2 + seed % 12:
        pair = rng.choice(tokens), rng.choice(tokens[: 3 + seed % 5])
        if "".join(pair) not in tokens:
            pairs.append(pair)
            tokens.append("".join(pair))
    merges = [(tokens.index(a), tokens.index(b), tokens.index(a + b)) for a, b in pairs]
    encoder = Encoder(BpeModel([token.encode() for token in tokens], merges, {}))
    reference_bpe = BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, pairs
    )
    for _ in range(20):
        word = "".join(rng.choices(tokens, k=20))
        streamed_ids = unpack_token_ids(
            encoder.transduce(letter.encode() for letter in word)
        )
        assert streamed_ids == [token.id for token in reference_bpe.tokenize(word)]


def test_merge_chain_determines_lookahead():
    # `abc` encodes as `a bc`, but `abcd` as `ab cd`: the last character changes the first token.
    tokens = [b"a", b"b", b"c", b"d", b"cd", b"bc", b"ab"]
    assert BpeModel(tokens, [(2, 3, 4), (1, 2, 5), (0, 1, 6)], {}).lookahead() == 3
    assert BpeModel(tokens, [(0, 1, 6), (1, 2, 5), (2, 3, 4)], {}).lookahead() == 1


def test_streams_tokens_from_unbounded_word(encoders):
    assert (
        len(unpack_token_ids(islice(encoders[0].transduce(repeat(b"the" * 1000)), 5)))
        > 3000
    )


@settings(deadline=None, database=None)
@given(
    ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)), step=st.integers(1, 4)
)
def test_decoding_matches_library_for_arbitrary_ids(model, library, ids, step):
    decoded = "".join(Decoder(model, step).decode(np.array(ids, np.int64)))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_round_trip_handles_null_and_duplicate_ids_and_conflicting_columns(
    spark, model
):
    rows = [(1, "héllo 😀"), (1, "héllo 😀"), (2, None), (None, " x ")]
    decoded_df = decode(
        encode(with_conflicting_columns(create_corpus_df(spark, rows)), model), model
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, "héllo 😀"),
        (1, "héllo 😀"),
        (2, ""),
        (None, " x "),
    ]


def test_handles_null_token_ids_and_empty_input(spark, model):
    rows = [(1, None), (2, [None, 64, -1])]
    token_ids_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_sorted_rows(decode(token_ids_df, model)) == [(1, ""), (2, "a")]
    assert encode_and_decode(create_corpus_df(spark, []), model).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeModel.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
