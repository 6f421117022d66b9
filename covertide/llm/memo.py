"""Cache tokenizer results for frequent words."""

from collections.abc import Callable


class WordCache(dict):
    """A dict that computes missing entries and clears itself when full.

    Unlike `functools.lru_cache`, it does not cache long keys, so its size in bytes is also bounded.
    """

    def __init__(
        self, compute: Callable, max_entries: int = 500_000, max_key_length: int = 48
    ):
        self._compute = compute
        self._entries = max_entries
        self._longest_key = max_key_length

    def __missing__(self, word: str):
        value = self._compute(word)
        if len(word) <= self._longest_key:
            if len(self) >= self._entries:
                self.clear()
            self[word] = value
        return value
