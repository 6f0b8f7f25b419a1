"""Tests for column functions using synthetic edge-case values."""

import csv
import datetime
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regtrail import MissingDataError
from regtrail.functions import codes, delimited, keys, links, months, text
from tests import brute_force
from tests.support import BLANK_KEY, A, C, make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def check(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_zero_pad_does_not_truncate(spark):
    cases = {"7": "0007", "": "0000", "12345": "12345", None: None}
    check(spark, lambda value: text.zero_pad(value, 4), cases)


def test_digits_only_keeps_only_ascii_digits(spark):
    check(
        spark, text.digits_only, {"1a.2/3": "123", "1\N{ARABIC-INDIC DIGIT TWO}²": "1"}
    )


def test_normalize_key_pads_or_truncates_to_14_digits(spark):
    cases = {
        "12.345.678/0001-90": A,
        "191000107": C,
        f"99{A}": A,
        f"{A}.0": f"{A[1:]}0",
        "abc": BLANK_KEY,
        None: BLANK_KEY,
    }
    check(spark, keys.normalize_key, cases)


def test_split_tokens_handles_unicode_whitespace(spark):
    cases = {
        "a,b;;c\N{NO-BREAK SPACE}d\N{EM SPACE}e\r\n": list("abcde"),
        " ,; ": [],
        None: None,
    }
    check(spark, text.split_tokens, cases)


def test_format_and_split_codes_round_trip(spark):
    code_lists = [[], ["0111301"], ["0111301", "6201501"]]
    round_tripped = apply_column_function(
        spark,
        lambda value: codes.split_codes(codes.format_codes(value)),
        code_lists,
        "array<string>",
    )
    assert round_tripped == code_lists


MONTH_INPUT_CASES = {
    None: "current",
    "": "current",
    "2024-11": "2024-11",
    "\t2024-11\N{NO-BREAK SPACE}\n": "2024-11",
    "2024-13": "2024-13",
    " ": None,
    "1999-12": None,
    "2024-1": None,
    "2024-11-01": None,
    "current": None,
}


def test_month_column_validates_format_only(spark):
    check(spark, months.as_of_month, MONTH_INPUT_CASES)
    check(spark, months.is_month, {"2024-11\n": False, "2024-11": True})


@pytest.mark.parametrize(("typed", "month"), MONTH_INPUT_CASES.items())
def test_parse_as_of_matches_column_validation(typed, month):
    if month is None:
        with pytest.raises(ValueError):
            months.parse_as_of(typed)
    else:
        assert (months.parse_as_of(typed) or "current") == month


def test_select_months_is_inclusive_and_raises_on_empty_range():
    published = ["2024-05", "2024-01", "2024-03"]
    assert months.select_months(published, "2024-02", None) == ["2024-03", "2024-05"]
    assert months.select_months(published, "2024-01", "2024-03") == [
        "2024-01",
        "2024-03",
    ]
    with pytest.raises(MissingDataError):
        months.select_months(published, "2024-04", "2024-04")


def test_month_arithmetic_crosses_year_boundary(spark):
    def next_month(month):
        return months.month_from_number(months.month_number(month) + 1)

    check(spark, next_month, {"2023-12": "2024-01", "2024-09": "2024-10", None: None})


def test_month_of_timestamp_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    month_end = datetime.datetime(2024, 1, 31, 23, 59)
    check(spark, months.month_of, {month_end: "2024-01"}, "timestamp_ntz")


def test_extracts_month_and_shard_links(spark):
    hrefs = [
        "2024-02/",
        "2024-01-old/",
        "2024-02/",
        "1999-12/",
        "x/2024-03/",
        "Other0.zip",
    ]
    hrefs += ["estabelecimentos1.ZIP", "Estabelecimentos0.zip", "Estabelecimentos.zip"]
    html = "".join(f'<a HREF="{href}">' for href in hrefs) + "<a href='2024-09/'>"
    check(spark, links.month_links, {html: ["2024-01", "2024-02"], None: None})
    check(
        spark,
        links.shard_links,
        {html: ["Estabelecimentos0.zip", "estabelecimentos1.ZIP"]},
    )


def test_sniff_delimiter_picks_semicolon_only_if_more_frequent_in_sample(spark):
    cases = {
        "a;b;c": ";",
        "a,b;c": ",",
        "": ",",
        "x" * 4096 + ";": ",",
        "\r\n" * 4095 + ";,": ";",
    }
    check(
        spark,
        lambda value: delimited.sniff_delimiter(delimited.sniff_sample(value)),
        cases,
    )


TRICKY_BYTES = st.sampled_from(
    b"a\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf4\xf5"
)


@given(
    st.lists(st.lists(TRICKY_BYTES, max_size=12).map(bytes), min_size=200, max_size=200)
)
def test_utf8_decoding_matches_python(spark, contents):
    valid_utf8 = "\N{REPLACEMENT CHARACTER}é€\N{GRINNING FACE}".encode()
    contents = [*contents, valid_utf8, b"\xed\xa0\x80", b"\xf0\x9f\x98"]
    decoded = apply_column_function(
        spark, delimited.decode_dropping, contents, "binary"
    )
    assert decoded == [content.decode(errors="ignore") for content in contents]


CSV_FRAGMENTS = st.sampled_from(
    ["a", "é", " ", "\\", '"', '""', ";", ",", "|", "\n", "\r\n"]
)


@given(
    st.lists(
        st.lists(CSV_FRAGMENTS, max_size=25).map("".join), min_size=100, max_size=100
    ),
    st.sampled_from(";,|"),
)
def test_csv_parsing_matches_python(spark, texts, delimiter):
    def parse(value):
        sep = F.lit(delimiter)
        value = delimited.skip_empty_lines(value)
        blocks = delimited.split_data_blocks(value, sep, block_records=2)
        records = F.flatten(
            F.transform(blocks, lambda block: delimited.split_records(block, sep))
        )
        records = F.array_compact(
            F.array_prepend(records, delimited.first_record(value, sep))
        )
        return F.transform(records, lambda record: delimited.split_fields(record, sep))

    assert apply_column_function(spark, parse, texts) == [
        brute_force.parse_csv_rows(t, delimiter) for t in texts
    ]


def test_large_field_does_not_overflow_stack(spark):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(['x"\n' * 300_000, *"y" * 50_000])

    def measure_fields(value):
        fields = delimited.split_fields(
            delimited.first_record(value, F.lit(",")), F.lit(",")
        )
        return F.array(F.size(fields), F.length(fields[0]))

    assert apply_column_function(spark, measure_fields, [buffer.getvalue()]) == [
        [50_001, 900_000]
    ]
