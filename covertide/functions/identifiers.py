"""Normalize and validate emails, domains and employer identification numbers (EINs, `NN-NNNNNNN`).

The roster report counts values without validating them, while the load repairs or rejects invalid
ones, so emails and EINs each have a lightly normalized form and a cleaned form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from covertide.functions.text import (
    WHITE_SPACE,
    empty_to_null,
    matches,
    strip,
    strip_spaces,
)

# A valid email address, after stripping and lowercasing.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
STANDARD_EIN_PATTERN = r"[0-9]{2}-[0-9]{7}"
NINE_DIGITS_PATTERN = r"[^0-9]*+(?:[0-9][^0-9]*+){9}"


def normalize_email(email: Column | str) -> Column:
    """Trim spaces and lowercase the email without validating it."""
    return F.lower(strip_spaces(email))


def clean_email(email: Column | str) -> Column:
    """Return the stripped, lowercased address if it is valid, otherwise null."""
    candidate = F.lower(strip(email))
    return F.when(matches(candidate, EMAIL_PATTERN), candidate)


def email_domain(email: Column | str) -> Column:
    """Extract the domain from an address validated by `clean_email`."""
    return F.substring_index(email, "@", -1)


def loose_email_domain(email: Column | str) -> Column:
    """Return the text after the first `@`, or null if no `@` has characters on both sides."""
    return F.when(
        F.rlike(email, F.lit("(?s).@.")), F.substr(email, F.instr(email, "@") + 1)
    )


def compact_ein(ein: Column | str) -> Column:
    """Remove all whitespace, with no other cleaning; return null if the result is empty."""
    return empty_to_null(F.regexp_replace(ein, f"[{WHITE_SPACE}]+", ""))


def is_standard_ein(ein: Column | str) -> Column:
    """Check whether the value matches `NN-NNNNNNN` exactly."""
    return matches(ein, STANDARD_EIN_PATTERN)


def standard_ein(ein: Column | str) -> Column:
    """Format as `NN-NNNNNNN`, ignoring non-digits; null unless there are exactly nine digits."""
    formatted = F.overlay(F.regexp_replace(ein, "[^0-9]+", ""), F.lit("-"), 3, 0)
    ein_col = F.col(ein) if isinstance(ein, str) else ein
    return F.when(is_standard_ein(ein), ein_col).when(
        matches(ein, NINE_DIGITS_PATTERN), formatted
    )


def clean_ein(ein: Column | str) -> Column:
    """Standardize the EIN, falling back to the stripped text; return null if blank."""
    return F.coalesce(standard_ein(ein), empty_to_null(strip(ein)))


def without_top_level_domain(domain: Column | str) -> Column:
    """`shop.co.example` becomes `shop.co`; a domain without a last label stays whole."""
    return F.regexp_replace(domain, r"\.[^.]++\z", "")
