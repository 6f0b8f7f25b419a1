"""Dump files and ZIP shards. The broken text and archives are made up for the tests."""

import io
import re
from zipfile import ZIP_STORED

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from regtrail.schemas import REGISTRY_FIELDS
from regtrail.sources.dumps import BlockParser, read_blocks, read_dump_files
from tests import brute_force
from tests.support import to_multiset, make_df, shard, make_zip

EDGE_CASE_DUMP = b"".join(
    [
        b'"00000191";"0001";"07";"";"a;b ""c""\nd\\";"0111301,0111302"\r\n',
        b"\r\n\n",
        b'1;2;3;;"line\r\nbreak";PRA\xc7A; padded ;back\\slash;5" pipe\n',
        b"#not;a;comment\n",
        b'""\n',
        b" \n",
        b'"""quoted""";""""\n',
        b";".join(b"%d" % field for field in range(35)) + b"\n",
        b'"no";"line end"',
    ]
)


def test_file_with_only_empty_lines_has_no_records(spark):
    assert (
        read_dump_files(make_df(spark, "shard_extracts", [("x", b"\r\n\n")])).count()
        == 0
    )


def test_reader_tolerates_malformed_records(spark):
    content = (
        b'"a"b"c";"d\n";x\n'
        + b";" * 30_000
        + b"\n\x00;\xff\n"
        + b'last;"never closed\nmore'
    )
    records = read_dump_files(make_df(spark, "shard_extracts", [("x", content)])).drop(
        "file_path"
    )
    assert to_multiset(records) == to_multiset(brute_force.parse_dump_records(content))


DUMP_FRAGMENTS = st.sampled_from(
    [b"a", b" ", b"\xc3\xa9", b"\xe7", b"\\", b'"', b'""', b";", b"\n", b"\r\n"]
)
CONTENTS = st.lists(DUMP_FRAGMENTS, max_size=40).map(b"".join)


@given(st.lists(CONTENTS, min_size=100, max_size=100))
def test_reader_matches_reference_parser_on_arbitrary_input(spark, contents):
    files = [(str(index), content) for index, content in enumerate(contents)]
    assert to_multiset(
        read_dump_files(make_df(spark, "shard_extracts", files))
    ) == to_multiset(
        (name, *fields)
        for name, content in files
        for fields in brute_force.parse_dump_records(content)
    )


@settings(max_examples=2000)
@given(CONTENTS, st.integers(1, 12))
def test_blocks_never_split_a_record(content, block_bytes):
    blocks = list(read_blocks(io.BytesIO(content), block_bytes))
    assert b"".join(blocks) == content
    actual = [
        fields for block in blocks for fields in brute_force.parse_dump_records(block)
    ]
    assert actual == brute_force.parse_dump_records(content)


@settings(max_examples=300)
@given(st.lists(CONTENTS, min_size=3, max_size=3), st.integers(600, 1500))
def test_record_boundaries_are_detected_from_block_tail(fragments, block_bytes):
    content = b'a";'.join(fragments) * 60
    blocks = read_blocks(io.BytesIO(content), block_bytes)
    actual = [
        fields for block in blocks for fields in brute_force.parse_dump_records(block)
    ]
    assert actual == brute_force.parse_dump_records(content)


@settings(max_examples=3000)
@given(
    st.lists(DUMP_FRAGMENTS | st.just(b";" * 28), min_size=1, max_size=20).map(b"".join)
)
def test_parser_matches_reference_for_any_field_count(content):
    rows = BlockParser(REGISTRY_FIELDS)(content).to_pylist()
    assert to_multiset(row.values() for row in rows) == to_multiset(
        brute_force.parse_dump_records(content)
    )


def test_bare_carriage_return_does_not_terminate_record():
    rows = BlockParser(["cnpj_ordem", "cnpj_basico"])(b"a\rb;c\r\n").to_pylist()
    assert rows == [{"cnpj_ordem": "c", "cnpj_basico": "a\rb"}]


@settings(max_examples=1000)
@given(
    st.lists(
        DUMP_FRAGMENTS | st.sampled_from([b"\r", b"\xef\xbb\xbf", b";" * 29]),
        min_size=1,
    )
)
def test_bare_carriage_returns_and_boms_are_parsed_as_data(fragments):
    content = b"".join(fragments)
    rows = BlockParser(REGISTRY_FIELDS)(content).to_pylist()
    masked_rows = brute_force.parse_dump_records(re.sub(rb"\r(?=[^\n])", b"~", content))
    expected = (
        [value and value.replace("~", "\r") for value in row] for row in masked_rows
    )
    assert to_multiset(row.values() for row in rows) == to_multiset(expected)


VALID_ZIP = make_zip(
    {"notes.pdf": b"x", "data/a.ESTABELE": b"1;2;3\n" * 500, "b.csv": b"4;5;6\n"}
)
# Corrupt the last bytes of the data, which only the checksum can detect.
BAD_CHECKSUM_ZIP = make_zip({"a.csv": b"1;2;3\n" * 500 + b"END"}, ZIP_STORED).replace(
    b"END", b"BAD"
)
FILES = [
    (shard("2024-01", VALID_ZIP), "ok", True),
    (shard("2024-01", make_zip({"a.TXT": b""}), "estabelecimentos1.ZIP"), "ok", True),
    (shard("2024-01", b"", "Estabelecimentos2.zip.part"), "not_shard", True),
    (shard("2024-01-old", VALID_ZIP), "bad_folder", False),
    (shard("2024-02", VALID_ZIP, "Other0.zip"), "not_shard", False),
    (shard("2024-03", VALID_ZIP), "ok", False),
    (shard("2024-03", b"", "Estabelecimentos1.zip"), "zero_bytes", False),
    (shard("2024-03", VALID_ZIP[:-40], "Estabelecimentos2.zip"), "corrupt", False),
    (shard("2024-03", VALID_ZIP[60:], "Estabelecimentos3.zip"), "corrupt", False),
    (shard("2024-03", BAD_CHECKSUM_ZIP, "Estabelecimentos4.zip"), "corrupt", False),
    (
        shard("2024-03", make_zip({"a.pdf": b"x"}), "Estabelecimentos5.zip"),
        "no_data_member",
        False,
    ),
]
