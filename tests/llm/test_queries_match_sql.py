"""Check that corpus queries expressible in SQL return the same rows as DuckDB."""

import duckdb
import pytest

from regtrail.llm import queries, queries_sql
from regtrail.sources.tables import table_location
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", ["repeated_passages", "best_inner_products", "benchmark_overlap"]
)
def test_query_matches_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_location(data_dir, table)}'"
        )
    duckdb_result = connection.execute(getattr(queries_sql, name.upper()))
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.columns == [column[0] for column in duckdb_result.description]
    assert to_multiset(result_df) == to_multiset(duckdb_result.fetchall())
