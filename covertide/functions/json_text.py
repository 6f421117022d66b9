"""Strict parsing of JSON objects stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from covertide.functions.text import matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"
_SENTINEL_KEY = "end"


def parse_json_object(text: Column | str) -> Column:
    """Parse JSON text for `is_complete_object` and `get_object_entries`.

    Assign the result to a named column so that it is parsed only once.

    This works around two limitations of Spark's parser. It ignores content after the first value,
    so the text is wrapped in an array with a trailing sentinel object that is only reached if the
    text is well-formed. It also converts every value to a string, so JSON strings are prefixed to
    distinguish `"true"` from `true`.
    """
    prefixed = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_PREFIX}$1')
    json_array = F.concat(F.lit("["), prefixed, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    return F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def is_complete_object(parsed: Column) -> Column:
    """Check whether the input was exactly one JSON object. Never returns null."""
    has_sentinel = F.map_contains_key(F.get(parsed, 1), _SENTINEL_KEY)
    return F.coalesce(F.get(parsed, 0).isNotNull() & has_sentinel, F.lit(False))


def get_object_entries(parsed: Column) -> Column:
    """Return the top-level `(key, value)` pairs in input order, including duplicate keys.

    Strings are unchanged, integers become decimal strings and all other values become null. The
    result is null unless the input was one complete object.
    """

    def decode_entry(entry: Column) -> Column:
        value = entry["value"]
        scalar = F.when(
            value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2))
        ).when(matches(value, "-?[0-9]+"), value)
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"), scalar.alias("value")
        )

    return F.when(
        is_complete_object(parsed),
        F.transform(F.map_entries(F.get(parsed, 0)), decode_entry),
    )


def get_entry_value(entries: Column | str, key: str, default: str | None) -> Column:
    """Return the last value for `key`, even if it is null, or `default` if the key is absent."""
    last_match = F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )
    fallback = F.struct(
        F.lit(key).alias("key"), F.lit(default).cast("string").alias("value")
    )
    return F.coalesce(last_match, fallback)["value"]
