from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regtrail import deliver_answers, export_answers
from regtrail.sources.export import (
    SMALL_FILE_BYTES,
    SMALL_FILES_PER_TASK,
    read_delivered_lines,
)
from regtrail.storage.delivery import DELIVERY_MARKER
from tests.support import A, B, C, to_multiset, make_df


def read_csv_bytes(folder: str) -> list[bytes]:
    return [file.read_bytes() for file in sorted(Path(folder).rglob("*.csv"))]


def test_delivery_writes_one_file_per_request_and_replaces_previous_output(
    spark, tmp_path
):
    rows = [(7, A, ["1", "2"]), (7, C, ["3"]), (7, B, []), (12, B, [])]
    answers = make_df(
        spark, "request_id bigint, cnpj string, cnaes array<string>", rows
    )
    output_dir = tmp_path / "new folder" / "answers"

    def read_delivered_files() -> dict[str, str]:
        files = output_dir.rglob("[!._]*")
        return {
            str(file.relative_to(output_dir)): file.read_bytes().decode()
            for file in files
        }

    expected_request_7 = {"7.csv": f'cnpj,cnaes\r\n{C},3\r\n{B},\r\n{A},"1,2"\r\n'}
    assert deliver_answers(answers, output_dir) == 2
    assert read_delivered_files() == expected_request_7 | {
        "12.csv": f"cnpj,cnaes\r\n{B},\r\n"
    }
    deliver_answers(answers.filter("request_id = 7"), output_dir)
    assert read_delivered_files() == expected_request_7
    assert to_multiset(read_delivered_lines(spark, output_dir)) == to_multiset(
        ("7.csv", line_number, line)
        for line_number, line in enumerate(expected_request_7["7.csv"].split(), 1)
    )
    assert deliver_answers(answers.limit(0), output_dir) == 0
    assert (
        read_delivered_files() == {}
        and read_delivered_lines(spark, output_dir).isEmpty()
    )


def test_only_small_delivered_files_share_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    small_files = {f"{index}.csv": 1 for index in range(SMALL_FILES_PER_TASK + 50)}
    large_files = {
        f"long-{index}.csv": SMALL_FILE_BYTES // len(A) for index in range(3)
    }
    (tmp_path / DELIVERY_MARKER).touch()
    for name, line_count in (small_files | large_files).items():
        (tmp_path / name).write_bytes(f"{A},\r\n".encode() * line_count)

    lines = read_delivered_lines(spark, tmp_path)
    assert lines.rdd.getNumPartitions() == 2 + len(large_files)
    assert to_multiset(lines) == to_multiset(
        (name, line_index + 1, f"{A},")
        for name, line_count in (small_files | large_files).items()
        for line_index in range(line_count)
    )


def test_reads_edge_case_delivered_files(spark, tmp_path):
    # Synthetic malformed and unrelated files.
    boundary_line = "x" * (SMALL_FILE_BYTES - 2)
    files = {
        DELIVERY_MARKER: "",
        "empty.csv": "",
        "cut.csv": "a\r\n\r\na\r\nno line end",
        "marked.csv": "\ufeffação\r\n",
        "limit.csv": f"{boundary_line}\r\n",
        "notes.txt": "a\r\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    truncated_file_rows = [("cut.csv", 1, "a"), ("cut.csv", 2, ""), ("cut.csv", 3, "a")]
    assert to_multiset(read_delivered_lines(spark, tmp_path)) == to_multiset(
        [
            *truncated_file_rows,
            ("marked.csv", 1, "\ufeffação"),
            ("limit.csv", 1, boundary_line),
        ]
    )


def test_exported_files_have_headers_and_are_globally_sorted(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    answers = spark.range(500).select(
        F.abs(F.hash("id")).cast("string").alias("cnpj"),
        F.array(F.lit("1")).alias("cnaes"),
    )
    files = [
        content.splitlines()
        for content in read_csv_bytes(export_answers(answers, tmp_path))
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {b"cnpj,cnaes"}
    data_lines = [line for lines in files for line in lines[1:]]
    assert len(data_lines) == 500 and data_lines == sorted(data_lines)
