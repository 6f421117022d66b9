"""The enrichment template, which defines the company attributes and their default values."""

import json
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import SparkSession

from covertide.storage.files import read_text

Template = Mapping[str, str | None]

# Attributes and default values used unless a template file overrides them.
DEFAULT_TEMPLATE: Template = MappingProxyType(
    {"industry": "Unknown", "revenue": None, "headcount": None}
)


def read_template(spark: SparkSession, path: str) -> Template:
    """Read the `sample_response` object from a JSON file, or return the default if it has none.

    Values are parsed like provider responses: strings are kept, integers are cast to strings and
    anything else becomes null.
    """
    sample = json.loads(read_text(spark, path)).get("sample_response")
    if sample is None:
        return DEFAULT_TEMPLATE
    return {
        key: str(value) if type(value) in (str, int) else None
        for key, value in sample.items()
    }
