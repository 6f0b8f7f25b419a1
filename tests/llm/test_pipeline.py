from collections import Counter

import pytest

import corpus_pipeline
from regtrail.storage.scratch import materialize, get_shared_folder
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SCHEMA,
    documents,
    make_edge_case_documents,
)
from tests.support import to_multiset, make_df, read_table_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_filter_drops_only_its_injected_bad_document(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    benchmark_text = max(
        (row["text"] for row in read_table_rows(data_dir, "benchmark")), key=len
    )
    # Synthetic data: high-quality texts with each line's words reversed, plus three bad variants.
    first, second, third = (
        "\n".join(
            " ".join(line.split()[-2::-1] + line.split()[-1:])
            for line in text.splitlines()
        )
        for text in sorted(set(texts), key=len)[-30::10]
    )
    bad_text_by_stage = {
        "quality": " ".join(f"{word}$$$" for word in second.split()),
        "near_duplicates": first.replace(" ", "  ", 5),
        "decontamination": f"{third}\n{benchmark_text}",
    }
    docs_df, expected_ids = documents(
        spark, [first, second, *bad_text_by_stage.values()]
    ), [0, 1, 2, 3, 4]
    for name in bad_text_by_stage:
        docs_df = materialize(STAGES[name](spark, docs_df, data_dir))
        del expected_ids[2]
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_cases_and_empty_input(spark, data_dir, name):
    docs_df = make_edge_case_documents(spark)
    result_df = STAGES[name](spark, docs_df, data_dir)
    assert result_df.columns == docs_df.columns
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if name != "sharding" or column not in ("shard", "slot")
    ]
    assert set(to_multiset(result_df.select(passthrough_columns))) <= {
        ("mine",) * len(passthrough_columns)
    }
    assert STAGES[name](spark, make_df(spark, SCHEMA, []), data_dir).isEmpty()


def test_run_returns_sharded_mixture_and_leaves_one_scratch_table(spark, data_dir):
    scratch_dir = get_shared_folder(spark) / "scratch"
    initial_table_count = len(scratch_dir.child_names())
    rows = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    assert len(scratch_dir.child_names()) == initial_table_count + 1

    docs_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert all(row.items() >= docs_by_id[row["doc_id"]].items() for row in rows)
    assert len({row["text"] for row in rows}) == len(copy_counts) and set(
        copy_counts.values()
    ) == {1, 2, 3}
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_cli_writes_shards_and_refuses_to_overwrite(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    argv = ["--tables", data_dir, "--output", f"{tmp_path}/mixture"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    output_df = spark.read.parquet(f"{tmp_path}/mixture").select("doc_id", "text")
    assert to_multiset(output_df) == to_multiset(
        (r["doc_id"], r["text"]) for r in read_table_rows(data_dir, "documents")
    )
