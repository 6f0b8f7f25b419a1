"""Tests for record cleaning and data quality checks using synthetic dirty records."""

from hypothesis import given
from hypothesis import strategies as st

from regtrail.operators import quality
from regtrail.operators.records import monthly_pairs, extract_pairs
from regtrail.schemas import PAIR_FIELDS
from tests import brute_force
from tests.support import A, B, to_multiset, make_df, make_record, make_records_df

# Each case is (five input fields, expected key, expected codes or rejection reason).
CASES = [
    (
        ("12345678", "0001", "90", "6201501", "6202300,6209100"),
        A,
        "6201501 6202300 6209100",
    ),
    (("191", "1", "7", "111301", None), "00000191000107", "0111301"),
    (
        ("11.222.333", "0001", "44", "4711-3/02", "4721-1/02|4722901;4711302"),
        B,
        "4711302 4721102 4722901",
    ),
    (("22222222", "0001", "22", None, "5611201,,"), "22222222000122", "5611201"),
    (("44444444", "0001", "44", "62015019", "8599604"), "44444444000144", "8599604"),
    (
        ("55555555", "0001", "55", "6201501", "6202300 6209100"),
        "55555555000155",
        "6201501",
    ),
    (("abc", "0001", "00", "6201501", None), "00000000000100", "6201501"),
    (("33333333", "0001", "33", "0000000", None), None, "no_valid_code"),
    (("66666666", "0001", "66", "6201501,6202300", None), None, "no_valid_code"),
    (("77777777", "0001", "77", None, None), None, "no_valid_code"),
    (("123456789", "1", "00", "6201501", None), None, "long_key_part"),
    ((None, "00001", "00", "6201501", None), None, "null_key_part"),
]


def make_records_from_fields(spark, rows):
    metadata = {"dump_month": "2024-01", "shard_name": "s"}
    return make_df(
        spark, "establishments", [metadata | dict(zip(PAIR_FIELDS, r)) for r in rows]
    )


def test_extracts_distinct_valid_pairs_from_dirty_records(spark):
    pairs_df = monthly_pairs(
        make_records_from_fields(spark, [fields for fields, _, _ in CASES] * 2)
    )
    assert to_multiset(pairs_df) == to_multiset(
        ("2024-01", key, code)
        for _, key, codes in CASES
        if key
        for code in codes.split()
    )


def test_invalid_records_are_rejected_with_reason(spark):
    rejected_df = quality.find_rejected_records(
        make_records_from_fields(spark, [fields for fields, _, _ in CASES] * 2)
    )
    assert to_multiset(rejected_df.drop(*quality.SHARD_KEY)) == to_multiset(
        (*fields, reason) for fields, key, reason in CASES * 2 if not key
    )


KEY_PART = st.none() | st.text("019 .x", max_size=5)
CODE_FIELD = st.none() | st.text("0019,;| -x", max_size=25)


@given(
    st.lists(st.tuples(*[KEY_PART] * 3, *[CODE_FIELD] * 2), min_size=100, max_size=100)
)
def test_cleaning_matches_python_reference(spark, rows):
    expected = set().union(
        *(brute_force.extract_record_pairs((*r[:3], *[None] * 8, *r[3:])) for r in rows)
    )
    assert (
        set(to_multiset(extract_pairs(make_records_from_fields(spark, rows))))
        == expected
    )


def test_irregular_codes_are_counted_by_field(spark):
    records_df = make_records_df(
        spark, make_record(A, None, "12,1-2;00,x"), make_record(B, "1,2345678")
    )
    assert to_multiset(
        quality.count_irregular_codes(records_df).drop("dump_month")
    ) == to_multiset(
        [
            ("secondary", "12", "padded", 2),
            ("secondary", "00", "zero", 1),
            ("primary", "12345678", "too_long", 1),
        ]
    )


def test_shard_stats_duplicate_count_respects_null_positions(spark):
    rows = [make_record(A, "1", uf="X")] * 3 + [
        make_record(A, "1", cep="X"),
        make_record(B, "0"),
    ]
    rows += [
        make_record(A, "1", "2", shard_name="second"),
        make_record(B, None, shard_name="useless"),
    ]
    stats_df = quality.compute_shard_stats(make_df(spark, "establishments", rows))
    assert to_multiset(stats_df.drop("dump_month")) == to_multiset(
        [
            ("Estabelecimentos0.zip", 5, 2, 1, 1, 1, 1),
            ("second", 1, 0, 0, 1, 2, 1),
            ("useless", 1, 0, 1, 0, 0, 0),
        ]
    )


def test_conflict_detection_flags_missing_codes_and_ignores_order(spark):
    rows = [make_record(A, "1", "2"), make_record(A, "2", "1")]
    rows += [make_record(B, "1"), make_record(B, "1"), make_record(B, None)]
    rows += [make_record(A, code, cnpj_dv=None) for code in "12"]
    assert to_multiset(
        quality.find_conflicting_keys(make_df(spark, "establishments", rows))
    ) == to_multiset([("2024-01", B, 3, 2, ["0000001"], ["0000001"])])
