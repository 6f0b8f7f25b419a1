"""Helpers for building small test inputs and comparing results. All sample data is synthetic."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regtrail import History, Snapshots
from regtrail.schemas import INTERVAL_SCHEMA, REGISTRY_FIELDS, SNAPSHOT_SCHEMA
from regtrail.sources.tables import TABLE_SCHEMAS, table_location

A = "12345678000190"
B = "11222333000144"
C = "00000191000107"
D = "99999999000199"
BLANK_KEY = "0" * 14

# April is not published.
MONTHS = ["2024-01", "2024-02", "2024-03", "2024-05"]
TIMELINE = {
    (A, "6201501"): "1111",
    (A, "6202300"): "1011",
    (A, "6209100"): "1110",
    (B, "4711302"): "0100",
    (C, "0111301"): "0001",
}
INTERVALS = [
    (A, "6201501", "2024-01", None),
    (A, "6202300", "2024-01", "2024-01"),
    (A, "6202300", "2024-03", None),
    (A, "6209100", "2024-01", "2024-03"),
    (B, "4711302", "2024-02", "2024-02"),
    (C, "0111301", "2024-05", None),
]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, so comparisons ignore order but not duplicates."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_location(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_location(data_dir, name)}'"
        )
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    cursor = run_sql(data_dir, sql)
    assert result.columns == [column[0] for column in cursor.description]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(result)
    if "double" not in dict(result.dtypes).values():
        assert actual == expected
        return

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(), key=lambda r: repr([v for v in r if type(v) is not float])
        )

    assert sort_rows(actual) == [
        pytest.approx(row, abs=1e-12) for row in sort_rows(expected)
    ]


def make_pair_rows(timeline: dict, months: list[str]) -> list[tuple]:
    return [
        (month, *pair)
        for pair, presence_flags in timeline.items()
        for month, flag in zip(months, presence_flags)
        if flag == "1"
    ]


def make_snapshots(
    spark: SparkSession, timeline: dict = TIMELINE, months: list = MONTHS
) -> Snapshots:
    return Snapshots(
        make_df(spark, SNAPSHOT_SCHEMA, make_pair_rows(timeline, months)), months
    )


def history_of(spark: SparkSession, intervals: list[tuple] = INTERVALS) -> History:
    return History(
        make_df(spark, INTERVAL_SCHEMA, [row for row in intervals if row[3] is None]),
        make_df(
            spark, INTERVAL_SCHEMA, [row for row in intervals if row[3] is not None]
        ),
    )


def make_record(
    key: str, primary_code: str | None, secondary_codes: str | None = None, **fields
) -> dict:
    return {
        "dump_month": "2024-01",
        "shard_name": "Estabelecimentos0.zip",
        "cnpj_basico": key[:8],
        "cnpj_ordem": key[8:12],
        "cnpj_dv": key[12:],
        "cnae_fiscal_principal": primary_code,
        "cnae_fiscal_secundaria": secondary_codes,
        **fields,
    }


def make_records_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, "establishments", records)


def make_timeline_records(
    timeline: dict = TIMELINE, months: list[str] = MONTHS
) -> list[dict]:
    return [
        make_record(key, code, dump_month=month)
        for month, key, code in make_pair_rows(timeline, months)
    ]


def make_dump_bytes(records: Iterable[dict]) -> bytes:
    escaped_rows = (
        [(r.get(name) or "").replace('"', '""') for name in REGISTRY_FIELDS]
        for r in records
    )
    return "".join('"' + '";"'.join(fields) + '"\n' for fields in escaped_rows).encode()


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_timeline_shards(
    timeline: dict = TIMELINE, months: list[str] = MONTHS
) -> list[dict]:
    """Build one valid ZIP shard per month, as rows representing files in the download directory."""
    records = make_timeline_records(timeline, months)
    dumps = {
        month: make_dump_bytes(r for r in records if r["dump_month"] == month)
        for month in months
    }
    return [
        shard(month, make_zip({"R.ESTABELE": content}))
        for month, content in dumps.items()
    ]


def shard(month: str, content: bytes, name: str = "Estabelecimentos0.zip") -> dict:
    return {"folder_name": month, "file_name": name, "file_bytes": content}


def make_sheet_rows_xml(*rows: Iterable[str]) -> str:
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(c)) for c in row)}</row>"
        for row in rows
    )


def make_workbook(
    sheets: dict[str, str], active_tab: int = 0, shared_strings: Iterable[str] = ()
) -> bytes:
    """Build an XLSX file from ``<row>`` XML keyed by sheet name. Sheet files are numbered in reverse."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_files = {
        name: f"sheet{len(sheets) - index}" for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{file}"/>' for name, file in sheet_files.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="{file}" Type="{rels_ns}/worksheet" Target="worksheets/{file}.xml"/>'
        for file in sheet_files.values()
    )
    members = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><bookViews><workbookView activeTab="{active_tab}"/>'
            f"</bookViews><sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships>{rels_xml}<Relationship Id="s" Type="{rels_ns}/sharedStrings"'
            ' Target="/xl/sharedStrings.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    for name, file in sheet_files.items():
        content = (
            f"<worksheet {main_xmlns}><sheetData>{sheets[name]}</sheetData></worksheet>"
        )
        members[f"xl/worksheets/{file}.xml"] = content
    return make_zip(members)
