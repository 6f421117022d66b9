"""Byte-level BPE encoding and decoding as streaming transducers.

The encoder buffers only the bytes that later merges can still affect, and emits every token before
them. The decoder buffers only the bytes of an incomplete UTF-8 character. Apart from the document
and its output, both use constant memory, even for megabytes of text without a space. Texts are
processed within their input partitions, with no shuffle.
"""

import codecs
import re
import struct
import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from covertide.llm.batches import map_texts, get_text_buffers
from covertide.llm.bpe_model import BpeModel, characters_up_to
from covertide.llm.documents import select_id_and_text
from covertide.llm.memo import WordCache
from covertide.operators.python_steps import Batches, map_batches

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross the word boundaries it sets.
# L, N and S are placeholders for Unicode letters, numbers and whitespace.
WORD_PATTERN = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
TOKEN_ID = np.dtype("<u4")


class Encoder:
    """Encodes text as packed little-endian 32-bit token ids, `step` characters at a time."""

    def __init__(self, model: BpeModel, step: int = 8192):
        self._step = step
        self._lookahead = model.lookahead()
        self._tokens = model.tokens
        self._results = [merged for _, _, merged in model.merges]
        self._ranks = [{} for _ in model.tokens]
        for rank, (left, right, _) in enumerate(model.merges):
            self._ranks[left][right] = rank
        self._byte_ids = {
            token[0]: i for i, token in enumerate(model.tokens) if len(token) == 1
        }
        self._special = model.special
        special_patterns = sorted(map(re.escape, model.special), key=len, reverse=True)
        self._find_special = re.compile("|".join(special_patterns) or "(?!)").finditer
        # Character classes are several times faster when limited to the Basic Multilingual Plane.
        self._basic_words = _compile_word_pattern(model.late_characters, 0xFFFF)
        self._all_words = _compile_word_pattern(model.late_characters, sys.maxunicode)
        self._known = WordCache(lambda word: b"".join(self.transduce([word.encode()])))

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the text's token ids in chunks. Special-token strings map to their own ids."""
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self._basic_words if is_bmp else self._all_words
        pos = 0
        for special_match in self._find_special(text):
            yield from self._encode_words(pattern, text, pos, special_match.start())
            yield _pack_token_ids([self._special[special_match.group()]])
            pos = special_match.end()
        yield from self._encode_words(pattern, text, pos, len(text))

    def transduce(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Incrementally encode one word from byte chunks, yielding ids once they are final."""
        pending = b""
        for chunk in chunks:
            pending += chunk
            if (n_stable_bytes := len(pending) - self._lookahead) > 0:
                ids = self._merged(pending)
                offsets = list(
                    accumulate((len(self._tokens[token]) for token in ids), initial=0)
                )
                n_stable_tokens = bisect_right(offsets, n_stable_bytes) - 1
                yield _pack_token_ids(ids[:n_stable_tokens])
                pending = pending[offsets[n_stable_tokens] :]
        yield _pack_token_ids(self._merged(pending))

    def _encode_words(
        self, pattern: re.Pattern, text: str, pos: int, end: int
    ) -> Iterator[bytes]:
        while pos < end:
            stop = min(pos + self._step, end)
            words = pattern.findall(text, pos, stop)
            if stop < end:
                # The next chunk can still change the last two words, e.g. `'l` followed by `l`.
                stop -= sum(map(len, words[-2:]))
                del words[-2:]
            if words:
                yield b"".join(map(self._known.__getitem__, words))
            else:
                stop = pattern.match(text, pos, end).end()
                offsets = range(pos, stop, min(self._step, self._lookahead + 1))
                yield from self.transduce(
                    text[i : min(i + offsets.step, stop)].encode() for i in offsets
                )
            pos = stop

    def _merged(self, data: bytes) -> list[int]:
        """Apply BPE merges in rank order, breaking ties from left to right."""
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = self._ranks
        no_merge = len(self._results)
        pair_ranks = [
            *[ranks[left].get(right, no_merge) for left, right in pairwise(ids)],
            no_merge,
        ]
        while (rank := min(pair_ranks)) < no_merge:
            pos = pair_ranks.index(rank)
            del ids[pos], pair_ranks[pos]
            merged = ids[pos] = self._results[rank]
            if pos:
                pair_ranks[pos - 1] = ranks[ids[pos - 1]].get(merged, no_merge)
            if pos + 1 < len(ids):
                pair_ranks[pos] = ranks[merged].get(ids[pos + 1], no_merge)
        return ids


class Decoder:
    """Decodes token ids to text, `step` tokens at a time."""

    def __init__(self, model: BpeModel, step: int = 8192):
        self._step = step
        self._tokens = pa.array(model.tokens, pa.large_binary())

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Yield the text in chunks. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        pending = b""
        for start in range(0, len(ids), self._step):
            chunk = ids[start : start + self._step]
            data, _ = get_text_buffers(
                self._tokens.take(chunk[(chunk >= 0) & (chunk < len(self._tokens))])
            )
            data = pending + data.tobytes()
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")


def encode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id` and `token_ids`.

    Null or empty text produces no tokens. Rows are encoded independently, so null and duplicate
    `doc_id` values pass through, and an empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            [
                np.frombuffer(ids, "<i4")
                for ids in _encode_batch(batch, broadcast_model)
            ],
        ]

    return map_texts(
        select_id_and_text(docs), tokenize_batch, "doc_id bigint, token_ids array<int>"
    )


def decode(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`. Nulls decode to empty text."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_ids(ids: pa.ListScalar) -> str:
        token_ids = ids.values.drop_null().to_numpy() if ids.is_valid else []
        return "".join(_get_encoder_and_decoder(broadcast_model)[1].decode(token_ids))

    def decode_batches(batches: Batches) -> Iterator[list]:
        return (
            [batch["doc_id"], list(map(decode_ids, batch["token_ids"]))]
            for batch in batches
        )

    tokens_df = encoded_df.select(encoded_df["doc_id"].cast("bigint"), "token_ids")
    return map_batches(tokens_df, decode_batches, "doc_id bigint, text string")


def encode_and_decode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    The ids are little-endian unsigned 32-bit integers, the layout a training loader memory-maps.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        packed = _encode_batch(batch, broadcast_model)
        decoder = _get_encoder_and_decoder(broadcast_model)[1]
        decoded = [
            "".join(decoder.decode(np.frombuffer(ids, TOKEN_ID))) for ids in packed
        ]
        return [
            batch["doc_id"],
            [len(ids) // TOKEN_ID.itemsize for ids in packed],
            packed,
            decoded,
        ]

    schema = "doc_id bigint, n_tokens bigint, packed_ids binary, decoded string"
    return map_texts(select_id_and_text(docs), round_trip_batch, schema)


def _encode_batch(batch: pa.RecordBatch, model: Broadcast) -> list[bytes]:
    encoder = _get_encoder_and_decoder(model)[0]
    return [b"".join(encoder.encode(text)) for text in batch["text"].to_pylist()]


@lru_cache(maxsize=1)
def _get_encoder_and_decoder(model: Broadcast) -> tuple[Encoder, Decoder]:
    """Return an encoder and decoder, cached per worker and reused across tasks."""
    return Encoder(model.value), Decoder(model.value)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _compile_word_pattern(punctuation: str, last_code: int) -> re.Pattern:
    """Compile the pre-tokenization pattern for code points up to `last_code`.

    Characters in `punctuation` are treated as punctuation regardless of their Unicode category.
    """
    characters = characters_up_to(last_code).translate(
        dict.fromkeys(map(ord, punctuation), "!")
    )
    ranges = {
        name: "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", characters)
        )
        for name, char_class in {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}.items()
    }
    return re.compile(WORD_PATTERN.format(**ranges))
