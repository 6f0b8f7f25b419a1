"""End-to-end CLI tests covering the store lifecycle."""

import pytest

from regtrail.cli import main
from regtrail.sources.export import read_export
from tests.support import (
    A,
    B,
    C,
    to_multiset,
    history_of,
    make_sheet_rows_xml,
    make_timeline_shards,
    make_workbook,
)


@pytest.fixture
def run(store, capsys):
    def run_command(command: str, *args: object, status: int = 0) -> str:
        assert main([command, "--store", store.root, *map(str, args)]) == status
        output = capsys.readouterr()
        return output.err if status else output.out

    return run_command


def test_build_update_lookup_and_repair(run, tmp_path):
    def write_shards(shards):
        for file in shards:
            (download_dir / file["folder_name"]).mkdir(parents=True)
            (download_dir / file["folder_name"] / file["file_name"]).write_bytes(
                file["file_bytes"]
            )

    download_dir = tmp_path / "downloads"
    shards = make_timeline_shards()
    write_shards(shards[:2])
    build_output = run("build", "--downloads", download_dir, "--start", "2024-01")
    assert "applied months: 2024-01 2024-02\n" in build_output
    assert run("lookup", B, "191000107") == f"{C} \n{B} 4711302\n"

    write_shards(
        [*shards[2:], shards[0] | {"folder_name": "2024-06", "file_bytes": b""}]
    )
    assert "stopped before 2024-06" in run(
        "update", "--downloads", download_dir, status=1
    )
    assert run("lookup", B, C) == f"{C} 0111301\n{B} \n"
    assert run("lookup", "--as-of", "2024-02", B) == f"{B} 4711302\n"
    assert "not a month" in run("lookup", "--as-of", "February", B, status=1)

    run("withdraw", "2024-02")
    run("rollback", "2024-03")
    run("compact")
    assert "applied months: 2024-01 2024-03\n" in run("status")


def test_lookup_reads_keys_from_files(spark, run, tmp_path):
    history_of(spark).open.write.parquet(f"{tmp_path}/open")
    table_args = [
        "--open-table",
        tmp_path / "open",
        "--closed-parts",
        tmp_path / "closed",
    ]
    run("adopt", *table_args, "--months", "2024-05")
    workbook_path = tmp_path / "keys.xlsx"
    export_dir = tmp_path / "export"
    workbook_path.write_bytes(
        make_workbook({"s": make_sheet_rows_xml(["name", "id"], ["Acme 1", C])})
    )
    (tmp_path / "note").write_text(f"{A}, {B}\n")

    run("lookup", "--file", workbook_path, "--export", export_dir)
    assert to_multiset(read_export(spark, export_dir)) == to_multiset(
        [(C, ["0111301"])]
    )
    run("lookup", "--text", tmp_path / "note", "--export", export_dir)
    assert to_multiset(read_export(spark, export_dir)) == to_multiset(
        [(A, ["6201501", "6202300"]), (B, [])]
    )
    error_output = run(
        "lookup",
        "--file",
        workbook_path,
        "--column",
        "x",
        "--export",
        export_dir,
        status=1,
    )
    assert """keys.xlsx: no column 'x' among ["name","id"]""" in error_output
    assert "is missing" in run(
        "lookup", "--file", tmp_path / "x.csv", "--export", export_dir, status=1
    )
