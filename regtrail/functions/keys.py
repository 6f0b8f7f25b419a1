"""Establishment keys (``cnpj``): 8 digits for the company, 4 for the branch, 2 check digits.

Validation intentionally differs by source. A registry record with a malformed key is dropped,
because guessing would corrupt the history. A user-supplied key is always normalized, because every
requested item must produce a result row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regtrail.functions.text import digits_only, has_min_digits, zero_pad

# Digits in the company, branch and check parts of a key.
PART_WIDTHS = (8, 4, 2)
COMPANY_WIDTH = PART_WIDTHS[0]
KEY_WIDTH = sum(PART_WIDTHS)
BLANK_KEY = "0" * KEY_WIDTH


def key_parts_valid(
    company: Column | str, branch: Column | str, check: Column | str
) -> Column:
    """Check that no raw key part is null or has too many digits. Cheap enough to filter on."""
    company_valid, branch_valid, check_valid = (
        ~has_min_digits(part, width + 1)
        for part, width in zip((company, branch, check), PART_WIDTHS)
    )
    return company_valid & branch_valid & check_valid


def compose_key(
    company: Column | str, branch: Column | str, check: Column | str
) -> Column:
    """Build a record's key from its three raw parts; return null if any part is invalid."""
    parts = zip((company, branch, check), PART_WIDTHS)
    key = F.concat(*(F.lpad(digits_only(part), width, "0") for part, width in parts))
    return F.when(key_parts_valid(company, branch, check), key)


def clean_company(company: Column | str) -> Column:
    """Return the 8-digit company ID, or null if the field is null or has too many digits."""
    padded = zero_pad(digits_only(company), COMPANY_WIDTH)
    return F.when(F.octet_length(padded) == COMPANY_WIDTH, padded)


def normalize_key(text: Column | str) -> Column:
    """Return the last 14 digits of user input, zero-padded; all zeros if null or without digits."""
    digits = F.coalesce(digits_only(text), F.lit(""))
    return F.substring(F.concat(F.lit(BLANK_KEY), digits), -KEY_WIDTH, KEY_WIDTH)


def company_of(key: Column | str) -> Column:
    """Extract the company ID from a normalized key."""
    return F.substring(key, 1, COMPANY_WIDTH)
