"""Activity codes (``cnae``): 7 digits, whose prefixes form a hierarchy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regtrail.functions.text import digits_only

CODE_WIDTH = 7
NO_CODE = "0" * CODE_WIDTH

# Code prefix length for each level of the hierarchy.
CODE_LEVELS = {"all": 0, "division": 2, "group": 3, "class": 5, "subclass": 7}


def pad_code(digits: Column) -> Column:
    """Zero-pad digits to the code width; return null if there are too many or all are zero."""
    code = F.lpad(digits, CODE_WIDTH, "0")
    return F.when((F.octet_length(digits) <= CODE_WIDTH) & (code != NO_CODE), code)


def clean_primary_code(primary: Column | str) -> Column:
    """Return the valid primary code, or null. It is parsed as one value, so a list is invalid."""
    return pad_code(digits_only(primary))


def clean_secondary_codes(secondary: Column | str) -> Column:
    """Normalize to digits and commas. Pipes and semicolons count as delimiters; spaces do not."""
    cleaned = F.regexp_replace(secondary, "[^0-9,;|]+", "")
    return F.replace(F.replace(cleaned, F.lit(";"), F.lit(",")), F.lit("|"), F.lit(","))


def merge_code_fields(primary: Column | str, secondary: Column | str) -> Column:
    """Merge both raw code fields into a non-null, comma-separated list of digit strings."""
    return F.concat_ws(",", digits_only(primary), clean_secondary_codes(secondary))


def parse_code_list(code_list: Column | str) -> Column:
    """Extract the distinct valid codes from a comma-separated list of digit strings."""
    # After prefixing each item with six zeros, a code is the last seven of up to thirteen digits.
    # A higher-order function would be simpler, but Spark has no codegen support for it.
    padded = F.replace(F.concat(F.lit(","), code_list), F.lit(","), F.lit(",000000"))
    codes = F.regexp_extract_all(padded, F.lit(",0{0,6}([0-9]{7})(?![0-9])"), 1)
    return F.array_distinct(F.array_remove(codes, NO_CODE))


def collect_codes(code: Column | str = "cnae") -> Column:
    """Collect distinct codes into a sorted array, bounded in size by the number of CNAE codes."""
    return F.sort_array(F.collect_set(code))


def format_codes(codes: Column | str) -> Column:
    """Format a code array as comma-separated text; an empty array gives an empty string."""
    return F.array_join(codes, ",")


def split_codes(text: Column | str) -> Column:
    """Split comma-separated codes into an array; the inverse of :func:`format_codes`."""
    return F.array_remove(F.split(text, ","), "")


def division_of(code: Column | str) -> Column:
    return F.substring(code, 1, CODE_LEVELS["division"])
