"""Parse delimited text stored in a column, where Spark's file reader cannot be used.

Records end at LF or CRLF. A field that starts with a double quote may contain delimiters, line
endings and doubled quotes; quotes elsewhere and backslashes are literals. All regex quantifiers are
possessive, so matching takes linear time and cannot overflow the stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regtrail.functions.text import count_occurrences

# The patterns use semicolons; ``_substitute_delimiter`` replaces them with the actual delimiter.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r"[^;\r\n]*+(?:\r(?=[^\n])[^;\r\n]*+)*+"
_FIELD = f'(?:"{_QUOTED}"?)?+{_UNQUOTED}'
# Matches a field, capturing its quoted and unquoted parts.
FIELD_PARTS = f'(?:"({_QUOTED})"?)?+({_UNQUOTED})'
RECORD = f"{_FIELD}(?:;{_FIELD})*+"
_LINE_ENDS = r"(?:\r?\n|\r\z)*+"

# The well-formed multi-byte sequences of UTF-8 (RFC 3629), one character per byte.
_MULTI_BYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

# Number of leading characters sampled to detect a file's delimiter.
SNIFF_CHARACTERS = 4096
BLOCK_RECORDS = 4096


def decode_dropping(content: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes. Any U+FFFD already in the input is preserved."""
    latin1_text = F.decode(content, "ISO-8859-1")
    cleaned = F.regexp_replace(
        latin1_text, rf"(?=[\x80-\xFF])(?:({_MULTI_BYTE})|[\x80-\xFF])", "$1"
    )
    repaired = F.encode(cleaned, "ISO-8859-1").cast("string")
    return F.coalesce(F.try_validate_utf8(content.cast("string")), repaired)


def sniff_sample(text: Column) -> Column:
    """Return the leading characters used for delimiter detection; CRLF counts as one."""
    prefix = F.substring(text, 1, 2 * SNIFF_CHARACTERS)
    return F.substring(
        F.replace(prefix, F.lit("\r\n"), F.lit("\n")), 1, SNIFF_CHARACTERS
    )


def sniff_delimiter(sample: Column) -> Column:
    """Return a semicolon if the sample has more semicolons than commas, otherwise a comma."""
    semicolon_count = count_occurrences(sample, ";")
    comma_count = count_occurrences(sample, ",")
    return F.when(semicolon_count > comma_count, ";").otherwise(",")


def skip_empty_lines(text: Column) -> Column:
    """Strip the byte-order mark and leading empty lines from ``text``."""
    return F.regexp_replace(text, rf"\A\x{{FEFF}}?+{_LINE_ENDS}", "")


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the record at the start of ``text`` without its line ending, or null if absent."""
    return F.regexp_substr(text, _substitute_delimiter(rf"\A{RECORD}", delimiter))


def split_data_blocks(
    text: Column, delimiter: Column, block_records: int = BLOCK_RECORDS
) -> Column:
    """Split the text after the first record into non-empty blocks of complete records."""
    line_pattern = rf"(?:(?!\z){RECORD}{_LINE_ENDS})"
    pattern = _substitute_delimiter(
        rf"\A{line_pattern}|({line_pattern}{{1,{block_records}}}+)", delimiter
    )
    return F.array_remove(F.regexp_extract_all(text, pattern, 1), "")


def split_records(text: Column, delimiter: Column) -> Column:
    """Split ``text`` into records without line endings, skipping empty lines."""
    lines = F.regexp_extract_all(
        text, _substitute_delimiter(rf"({RECORD})\r?\n?", delimiter), 1
    )
    return F.array_remove(lines, "")


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    pattern = _substitute_delimiter(f";({_FIELD})", delimiter)
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(delimiter, record), pattern, 1), _unquote
    )
    can_split_directly = delimiter.isin(",", ";") & ~record.contains('"')
    return F.when(can_split_directly, F.split(record, delimiter)).otherwise(
        parsed_fields
    )


def extract_nth_fields(block: Column, delimiter: Column, index: Column) -> Column:
    """Extract the unquoted field at ``index`` from each record in a block; empty if missing."""
    pattern_prefix = _substitute_delimiter(rf"(?!\z)(?:(?:{_FIELD};){{", delimiter)
    pattern_suffix = _substitute_delimiter(
        f"}}+({_FIELD})|{_FIELD})(?:;{_FIELD})*+{_LINE_ENDS}", delimiter
    )
    pattern = F.concat(pattern_prefix, index.cast("string"), pattern_suffix)
    return F.transform(F.regexp_extract_all(block, pattern, 1), _unquote)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED})"?'
    quoted_content = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(quoted_content, F.regexp_replace(field, quoted_pattern, ""))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _substitute_delimiter(pattern: str, delimiter: Column) -> Column:
    escaped = F.concat(F.lit(r"\x{"), F.hex(F.ascii(delimiter)), F.lit("}"))
    return F.replace(F.lit(pattern), F.lit(";"), escaped)
