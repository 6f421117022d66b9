"""Compute unigram tokenizer token counts without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. A Viterbi
pass tracks only the best score and its piece count at each position, so no lattice or backtracking
is needed. Counting is map-only and requires no shuffle.
"""

import heapq
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import log
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from covertide.llm.batches import map_texts
from covertide.llm.documents import select_id_and_text
from covertide.llm.memo import WordCache

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Vocabulary pieces with log-probabilities, and the SentencePiece model that normalises text.

    With `byte_fallback`, an unknown character counts as one token per byte. Otherwise, each run of
    unknown characters counts as one token.
    """

    pieces: Sequence[tuple[str, float]]
    byte_fallback: bool
    normalizer: bytes

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model file.

        Unigram scores are used as is, so counts match the tokenizer exactly. A BPE model stores
        integer ranks instead, so its pieces are scored by Zipf's law, rounded to multiples of 1/16
        to keep sums exact. The resulting counts only approximate the BPE tokenizer's.
        """
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        all_ids = range(model.get_piece_size())
        ids = [i for i in all_ids if not any(check(i) for check in special_checks)]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / i for i in all_ids[1:])
            scores = [round(-16 * log((i + 1) * harmonic_sum)) / 16 for i in ids]
        pieces = list(zip(map(model.id_to_piece, ids), scores))
        return cls(pieces, any(map(model.is_byte, all_ids)), model_proto)


class PieceCounter:
    """Counts the pieces in the most probable segmentation of a text."""

    def __init__(self, model: UnigramModel):
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.pieces:
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._known = {piece for piece, _ in model.pieces if len(piece) == 1}
        self._window = max(len(piece) for piece, _ in model.pieces) + 1
        self._unknown_score = min(score for _, score in model.pieces) - UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._normalize = SentencePieceProcessor(model_proto=model.normalizer).normalize
        # Splitting before a word's leading spaces is safe unless a piece can span that boundary.
        split_words = SPACE_MARKER in self._automaton and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece, _ in model.pieces
        )
        self._split = re.compile(
            f"{SPACE_MARKER}*+[^{SPACE_MARKER}]*+" if split_words else "(?s).+"
        ).findall
        self._counts = WordCache(self._viterbi)

    def count(self, text: str) -> int:
        return sum(map(self._counts.__getitem__, self._split(self._normalize(text))))

    def _viterbi(self, word: str) -> int:
        """Return the token count of the best path, breaking ties by the longest last piece.

        Matches ending at the same position arrive longest first, so only a strictly higher score
        replaces the current best.
        """
        window = self._window
        prev_end = -1
        best_score = 0.0
        last_unknown_end = None
        scores, counts = [0.0] * window, [0] * window
        for end, (length, score, n_tokens) in self._matches(word):
            path_score = scores[(end - length) % window] + score
            if end != prev_end or path_score > best_score:
                if n_tokens is None:
                    n_tokens = int(last_unknown_end != end - 1)
                    last_unknown_end = end
                prev_end, best_score = end, path_score
                scores[end % window] = path_score
                counts[end % window] = counts[(end - length) % window] + n_tokens
        return counts[prev_end % window]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple]]:
        """Return (last index, (length, score, token count)) for each piece or unknown character."""
        if self._known.issuperset(word):
            return self._automaton.iter(word)
        unknown_matches = (
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for pos, char in enumerate(word)
            if char not in self._known
        )
        return heapq.merge(
            self._automaton.iter(word), unknown_matches, key=itemgetter(0)
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row's full text, excluding BOS and EOS tokens.

    Null or empty text has zero tokens. Rows are counted independently, so null and duplicate ids
    pass through. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            list(
                map(
                    _get_piece_counter(broadcast_model).count, batch["text"].to_pylist()
                )
            ),
        ]

    return map_texts(
        select_id_and_text(docs), count_batch, "doc_id bigint, n_tokens bigint"
    )


@lru_cache(maxsize=1)
def _get_piece_counter(model: Broadcast) -> PieceCounter:
    """Return the per-worker counter, reusing its automaton and word cache across tasks."""
    return PieceCounter(model.value)
