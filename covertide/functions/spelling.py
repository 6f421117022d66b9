"""Blocking keys for fuzzy string matching with an equi-join."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented Latin letters to base letters. Letters with a stroke have no Unicode decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
} | {"ø": "o", "ł": "l", "đ": "d", "ı": "i"}


def fold_letters(text: Column | str) -> Column:
    """Lowercase the text and remove accents."""
    folded = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(folded, r"\p{M}+", "")


def one_edit_keys(text: Column) -> Column:
    """Return join keys that match strings one insertion, deletion or substitution apart.

    Each key hashes the prefix and suffix around a wildcard of zero or one character. Strings that
    share a key differ only at the wildcard, so their number is bounded by the alphabet size.
    """

    def hash_wildcard_variant(index: Column) -> Column:
        position = F.floor(index / 2).cast("int")
        width = index % 2
        return F.xxhash64(
            F.left(text, position), position, F.substr(text, position + width + 1)
        )

    return F.transform(F.sequence(F.lit(0), F.length(text) * 2), hash_wildcard_variant)


def deletion_keys(text: Column) -> Column:
    """Return hashes of the text and each of its single-character deletions.

    Strings that differ by one edit or one adjacent transposition share a key.
    """

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(text, position), F.substr(text, position + 2))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(text)), hash_deletion_variant)
    )
