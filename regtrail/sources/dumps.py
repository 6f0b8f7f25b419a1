"""Read registry dumps: 30 fields, no header, semicolon-delimited, double-quoted, mostly UTF-8.

Compression and quoted newlines both make a dump unsplittable, and one shard can hold a third of a
month's data. The task that opens a file therefore does minimal work: it streams the file through
Arrow's CSV parser, which is faster than decompression, and selects only the requested fields. The
blocks of records are then repartitioned across the cluster for the expensive cleaning step.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, count
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.functions.delimited import FIELD_PARTS, RECORD
from regtrail.schemas import REGISTRY_FIELDS, build_string_schema
from regtrail.sources.files import FileRow, content_column, open_file

BLOCK_BYTES = 1 << 20
BLOCKS_PER_BATCH = 16
STATUS_OK = "ok"

_COMPLETE_RECORDS = re.compile(rf"(?:{RECORD}\r?\n)*+".encode())
# Whether this is a closing quote or a stray one, a new field starts after the semicolon.
_UNAMBIGUOUS_FIELD_START = re.compile(rb'[^;\n"]";')
_BARE_CARRIAGE_RETURN = re.compile(r"\r(?=[^\n])")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class CorruptFileError(Exception):
    """Raised when a file cannot be fully read. The message is used as the file's status."""


def read_dump_files(
    files_df: DataFrame,
    metadata_column: str = "file_path",
    fields: Sequence[str] = REGISTRY_FIELDS,
) -> DataFrame:
    """Parse extracted dump files into records, each with its file's ``metadata_column``."""

    def read_file_blocks(file: FileRow) -> Iterator[bytes]:
        with open_file(file) as stream:
            yield from read_blocks(stream)

    blocks_df = parse_blocks(
        files_df.select(*{metadata_column, content_column(files_df)}),
        [metadata_column],
        read_file_blocks,
        fields,
    )
    return explode_records(blocks_df, [metadata_column])


def parse_blocks(
    files_df: DataFrame,
    metadata_columns: Sequence[str],
    block_reader: Callable[[FileRow], Iterable[bytes]],
    fields: Sequence[str],
) -> DataFrame:
    """Return the string ``metadata_columns`` and ``block_no, record_count, records`` per block.

    Each file ends with a row that has no records and reports its ``status``: ``STATUS_OK``, or
    the message of the ``CorruptFileError`` raised by ``block_reader``. Empty and missing fields
    are null; fields beyond the thirtieth are ignored.
    """

    def parse_file(file: FileRow, parser: BlockParser) -> Iterator[tuple]:
        metadata = [file[name] for name in metadata_columns]
        status = STATUS_OK
        try:
            for block_no, block in enumerate(block_reader(file)):
                yield *metadata, None, block_no, parser(block)
        except CorruptFileError as error:
            status = str(error)
        yield *metadata, status, -1, parser.schema.empty_table()

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = BlockParser(fields)
        file_rows = (file for batch in batches for file in batch.to_pylist())
        parsed_blocks = (
            block for file in file_rows for block in parse_file(file, parser)
        )
        for blocks in batched(parsed_blocks, BLOCKS_PER_BATCH):
            *metadata, block_numbers, tables = zip(*blocks)
            values = [
                column.combine_chunks() for column in pa.concat_tables(tables).columns
            ]
            offsets = pa.array(accumulate(map(len, tables), initial=0), pa.int32())
            records = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(values, fields)
            )
            columns = [
                *(pa.array(column, pa.string()) for column in metadata),
                pa.array(block_numbers),
            ]
            names = [*metadata_columns, "status", "block_no", "record_count", "records"]
            yield pa.record_batch([*columns, records.value_lengths(), records], names)

    records_ddl = f"records array<struct<{build_string_schema(*fields)}>>"
    schema = f"{build_string_schema(*metadata_columns, 'status')}, block_no bigint, record_count int, {records_ddl}"
    return files_df.mapInArrow(parse_partition, schema)


def explode_records(blocks_df: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Repartition parsed blocks and explode them into records, keeping ``metadata_columns``."""
    return blocks_df.repartition(*metadata_columns, "block_no").select(
        *metadata_columns, F.inline("records")
    )


def read_blocks(stream: BinaryIO, block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Read a dump in blocks of about ``block_bytes``, aligned to record boundaries."""
    buffer = stream.read(block_bytes)
    while chunk := stream.read(max(block_bytes, len(buffer) // 2)):
        if end := _find_last_record_end(buffer):
            yield buffer[:end]
        buffer = buffer[end:] + chunk
    if buffer:
        yield buffer


def _find_last_record_end(content: bytes) -> int:
    """Return the last complete record's end offset, or 0. Scanning the tail is usually enough."""
    if field_start := _UNAMBIGUOUS_FIELD_START.search(content, len(content) * 63 // 64):
        if (
            end := _COMPLETE_RECORDS.match(content, field_start.end()).end()
        ) > field_start.end():
            return end
    return _COMPLETE_RECORDS.match(content).end()


class BlockParser:
    """Parses a block of complete records into an Arrow table with the given fields.

    Arrow parses records with exactly 30 fields. The rare ragged rows fall back to regex parsing.
    """

    def __init__(self, fields: Sequence[str]) -> None:
        self.schema = pa.schema((name, pa.string()) for name in fields)
        self._ragged: list[str] = []
        self._layout = csv.ReadOptions(column_names=REGISTRY_FIELDS, use_threads=False)
        self._dialect = csv.ParseOptions(
            delimiter=";", newlines_in_values=True, invalid_row_handler=self._set_aside
        )
        self._columns = csv.ConvertOptions(
            include_columns=fields,
            column_types=self.schema,
            null_values=[""],
            strings_can_be_null=True,
        )

    def __call__(self, block: bytes) -> pa.Table:
        text = block.decode(errors="replace")
        if not _BARE_CARRIAGE_RETURN.search(text):
            return self._parse(text)
        # Arrow treats a bare CR as a line ending, so swap in an unused character while parsing.
        placeholder = next(
            char for char in map(chr, count(0xF0000)) if char not in text
        )
        table = self._parse(_BARE_CARRIAGE_RETURN.sub(placeholder, text))
        restored = [
            pc.replace_substring(column, placeholder, "\r") for column in table.columns
        ]
        return pa.table(restored, schema=self.schema)

    def _parse(self, text: str) -> pa.Table:
        # Arrow strips a leading BOM. Preserve it by prepending an empty line, which Arrow skips.
        if text.startswith(_BYTE_ORDER_MARK):
            text = f"\n{text}"
        content = text.encode()
        self._ragged.clear()
        self._layout.block_size = len(content) + 1
        table = csv.read_csv(
            pa.py_buffer(content), self._layout, self._dialect, self._columns
        )
        if not self._ragged:
            return table
        # Arrow strips an invalid row's line ending, even when it is inside an unclosed quote.
        if not _find_last_record_end(f"{self._ragged[-1]}\n".encode()):
            return self._parse_by_pattern([text])
        return pa.concat_tables([table, self._parse_by_pattern(self._ragged)])

    def _set_aside(self, row: csv.InvalidRow) -> str:
        self._ragged.append(row.text)
        return "skip"

    def _parse_by_pattern(self, texts: Iterable[str]) -> pa.Table:
        rows = []
        for text in texts:
            for record in filter(None, re.findall(rf"({RECORD})\r?\n?", text)):
                parts = re.findall(f";{FIELD_PARTS}", f";{record}")
                values = (
                    quoted.replace('""', '"') + unquoted or None
                    for quoted, unquoted in parts
                )
                rows.append(dict(zip(REGISTRY_FIELDS, values)))
        return pa.Table.from_pylist(rows, self.schema)
