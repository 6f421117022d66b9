"""Vocabulary, merges and pre-tokenization rules of a byte-level BPE tokenizer, loaded from JSON."""

import json
import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel


@dataclass(frozen=True)
class BpeModel:
    """A byte-level BPE model.

    `tokens` holds the bytes of each token id. `merges` lists (left, right, merged) ids by rank.
    `late_characters` are letters and digits added to Unicode too recently for the tokenizers
    library, which splits them like punctuation.
    """

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    late_characters: str = ""

    @classmethod
    def from_file(cls, path: str) -> "BpeModel":
        """Load a tokenizers JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        vocab = config["model"]["vocab"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        char_to_byte = _build_byte_alphabet()
        for token, token_id in (vocab | special).items():
            tokens[token_id] = (
                token.encode()
                if token in special
                else bytes(map(char_to_byte.get, token))
            )
        pairs = [
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(tokens, merges, special, _find_unrecognized_characters())

    def lookahead(self) -> int:
        """Return how many bytes must follow a token to guarantee that it is final.

        Further input can only change a token through its right neighbour, so a change propagates
        left along a chain of merges of increasing rank (Berglund and van der Merwe, "Formalizing
        BPE Tokenization", 2023). `max_distance` tracks how far a change can have propagated when a
        token is the first one affected. The result is the length of the longest chain.
        """
        max_distance = defaultdict(int)
        merge_inputs = set()
        for left, right, merged in self.merges:
            if merged in merge_inputs:
                raise ValueError(
                    "A token is merged further before the merge that makes it."
                )
            merge_inputs.update((left, right))
            max_distance[left] = max(
                max_distance[left], max_distance[right] + len(self.tokens[left])
            )
            max_distance[merged] = max(max_distance[merged], max_distance[left])
        return max(max_distance.values(), default=0)


def characters_up_to(max_code_point: int) -> str:
    """Return all characters through `max_code_point` in order, replacing surrogates with U+FFFD."""
    return (
        np.arange(max_code_point + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            x["single_word"] or x["lstrip"] or x["rstrip"]
            for x in config["added_tokens"]
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }


@cache
def _find_unrecognized_characters() -> str:
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    alphanumeric = regex.sub(r"[^\p{L}\p{N}]+", "", characters_up_to(sys.maxunicode))
    recent_chars = (x for x in alphanumeric if unicodedata.category(x) == "Cn")
    return "".join(
        x for x in recent_chars if len(pre_tokenizer.pre_tokenize_str(f"!{x}")) == 1
    )
