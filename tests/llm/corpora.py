"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score Score_ size shard slot lane offset salt copies copy target fingerprint component_id keep"
    " doc_no text_hash source_key n_words item_ids contaminated removed_spans result kept_text"
    " licenses license_sentences threshold label draw value row start tie count term position"
).split()


def make_random_text(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark, SCHEMA, [(i, text, "en", "web") for i, text in enumerate(texts)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, duplicate rows and IDs."""
    rng = random.Random(7)
    shared_text = make_random_text(rng, 60)
    duplicate_text = make_random_text(rng, 50)
    return [
        (0, None, None, None),
        (1, "", "en", "web"),
        (2, " \t\r\n\x0b\x0c", "en", "web"),
        (3, "Éclair ÉCLAIR  İ\N{NO-BREAK SPACE}x 😀\x00 end", "fr", "books"),
        (4, f"{make_random_text(rng, 70_000)} {shared_text}", "en", "books"),
        (-5, f"{shared_text}\n{make_random_text(rng, 40)}", None, "web"),
        *[(6, duplicate_text, "en", None)] * 2,
        (6, make_random_text(rng, 45), "de", None),
        (None, make_random_text(rng, 40), "en", "web"),
        (None, shared_text, "en", "web"),
        (2**62, "one", "en", "web"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from ``make_edge_case_rows``, adding conflicting columns set to "mine"."""
    return make_df(spark, SCHEMA, make_edge_case_rows()).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def assert_input_preserved(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that all input rows and columns are preserved, except overwritten output columns."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in output_columns
    ]
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS, *output_columns}
    )
    assert result_df.select(passthrough_columns).collect() == [
        ("mine",) * len(passthrough_columns)
    ] * len(make_edge_case_rows())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
