"""Test every corpus query against empty and all-null tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regtrail.llm import queries
from regtrail.sources.tables import table_location

PER_DOCUMENT_QUERIES = [
    queries.document_licenses,
    queries.toxicity_scores,
    queries.stored_token_ids,
    queries.simhash_groups,
    queries.shard_placement,
    queries.repeated_passages,
    queries.source_mixture,
    queries.quality_scores,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("rows", [0, 2])
def test_queries_return_one_row_per_document(spark, data_dir, tmp_path, rows):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        schema = pq.read_schema(table_location(data_dir, name))
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), table_location(tmp_path, name)
        )

    def count_rows(query) -> int:
        return len(query(spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(count_rows, PER_DOCUMENT_QUERIES)) == [rows] * len(
            PER_DOCUMENT_QUERIES
        )
    assert count_rows(queries.best_inner_products) == 0
