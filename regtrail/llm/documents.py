"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.schemas import get_unique_column_name

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Join key for documents in intermediate tables. It is never null and distinguishes texts that
# share an id, so only exact duplicates have the same key.
DOC_KEY = ["doc_no", "text_hash"]
DOC_KEY_SCHEMA = "doc_no long, text_hash long"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def tokenize_text() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def key_columns() -> dict[str, Column]:
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    return {"doc_no": doc_no, "text_hash": F.xxhash64(text_or_empty())}


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY``, followed by ``columns``."""
    return docs.select(
        *(expr.alias(name) for name, expr in key_columns().items()), *columns
    )


def join_results(
    docs: DataFrame, results: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOC_KEY`` plus any ``extra_keys``."""
    return _join_by_key(docs, results, key_columns() | extra_keys, "left")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``DOC_KEY`` is in ``excluded``. No text is shuffled if that table is small."""
    return _join_by_key(docs, excluded.select(DOC_KEY), key_columns(), "left_anti")


def _join_by_key(
    docs: DataFrame, table: DataFrame, keys: dict[str, Column], how: str
) -> DataFrame:
    key_aliases = {name: get_unique_column_name(name, docs) for name in keys}
    return (
        docs.withColumns({key_aliases[name]: expr for name, expr in keys.items()})
        .drop(*(name for name in table.columns if name not in keys))
        .join(table.withColumnsRenamed(key_aliases), list(key_aliases.values()), how)
        .drop(*key_aliases.values())
    )


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Lazily yield the UTF-8 bytes of each text in a batch."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
