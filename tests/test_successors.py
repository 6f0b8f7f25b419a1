"""Tests for successor linking on synthetic re-registrations mixed with unrelated businesses."""

import random
from functools import cache

import pytest

from regtrail.analytics.successors import BLOCK_SIZE, link_successors
from regtrail.queries import estimates
from regtrail.queries.common_sql import CLEAN_RECORDS
from tests.support import MONTHS, to_multiset, make_df, make_record, run_sql

SHOP = {
    "nome_fantasia": "Padaria São João Ltda",
    "logradouro": "DAS FLORES",
    "numero": "12",
    "cep": "01000000",
    "municipio": "7107",
}


def make_establishment_history(
    key: int, presence_mask: str, fields: dict
) -> list[dict]:
    present_months = [
        month for month, flag in zip(MONTHS, presence_mask) if flag == "1"
    ]
    return [
        make_record(f"{key:014d}", "1", dump_month=month, **fields)
        for month in present_months
    ]


def collect_successor_links(
    spark, *histories: list[dict], **options
) -> set[tuple[int, int]]:
    rows = [
        *make_establishment_history(0, "1111", {}),
        *(row for history in histories for row in history),
    ]
    links_df = link_successors(make_df(spark, "establishments", rows), **options)
    return {
        (int(old_key), int(new_key))
        for old_key, new_key in to_multiset(links_df.select("cnpj", "successor_cnpj"))
    }


def test_links_most_similar_candidate_within_time_window(spark):
    assert collect_successor_links(
        spark,
        make_establishment_history(1, "1100", SHOP),
        make_establishment_history(
            2, "0011", SHOP | {"nome_fantasia": "PADARIA SAO JOAO ME"}
        ),
        make_establishment_history(
            3, "0011", SHOP | {"nome_fantasia": "Nova Padaria São João"}
        ),
        make_establishment_history(4, "1111", SHOP),
        make_establishment_history(
            5, "1100", SHOP | {"nome_fantasia": "Padaria São José"}
        ),
    ) == {(1, 2)}


def test_candidate_ties_are_broken_by_lowest_key(spark):
    candidates = [make_establishment_history(key, "0011", SHOP) for key in (3, 2, 4)]
    assert collect_successor_links(
        spark, make_establishment_history(1, "1100", SHOP), *candidates
    ) == {(1, 2)}


def test_finds_successor_when_all_its_blocks_are_oversized(spark):
    names = [
        "Pastelaria",
        "Papelaria",
        "Pizzaria",
        "Drogaria",
        "Bar",
        "Kioske",
        "Xonfeitaria",
    ]
    candidates = [
        make_establishment_history(key, "0011", SHOP | {"nome_fantasia": name})
        for key, name in enumerate(names, 2)
    ]
    predecessor = make_establishment_history(
        1, "1100", SHOP | {"nome_fantasia": "Confeitaria"}
    )
    assert collect_successor_links(spark, predecessor, *candidates, block_size=5) == {
        (1, 8)
    }


def test_links_name_with_changed_prefix_and_suffix_in_oversized_address_block(spark):
    names = ["Konfeitarias", *(f"Loja {number}" for number in range(BLOCK_SIZE))]
    candidates = [
        make_establishment_history(key, "0011", SHOP | {"nome_fantasia": name})
        for key, name in enumerate(names, 2)
    ]
    predecessor = make_establishment_history(
        1, "1100", SHOP | {"nome_fantasia": "Confeitaria"}
    )
    assert collect_successor_links(spark, predecessor, *candidates) == {(1, 2)}


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    insert_or_delete_cost = 1 + min(edit_distance(a[1:], b), edit_distance(a, b[1:]))
    return min(insert_or_delete_cost, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


@pytest.mark.parametrize("block_size", [2, 1_000_000])
def test_links_match_brute_force_regardless_of_block_size(
    spark, no_broadcast, block_size
):
    rng = random.Random(7)
    predecessor_names = {key: "".join(rng.choices("ABC", k=8)) for key in range(1, 61)}
    candidates = [
        (f"X{predecessor_names[rng.randint(1, 40)][1:-1]}Z", rng.choice([2, 3]), key)
        for key in range(100, 150)
    ]
    matches_by_successor = {}
    for old_key, name in predecessor_names.items():
        distance, _, new_key = min(
            (edit_distance(name, candidate_name), *rest)
            for candidate_name, *rest in candidates
        )
        # At the same address, eight-letter names match if their edit distance is at most three.
        if distance <= 3:
            matches_by_successor.setdefault(new_key, []).append((distance, old_key))
    expected = {
        (min(matches)[1], new_key) for new_key, matches in matches_by_successor.items()
    }

    histories = [
        make_establishment_history(old_key, "1100", SHOP | {"nome_fantasia": name})
        for old_key, name in predecessor_names.items()
    ]
    for name, first_month_index, new_key in candidates:
        histories.append(
            make_establishment_history(
                new_key,
                ("0" * first_month_index).ljust(4, "1"),
                SHOP | {"nome_fantasia": name},
            )
        )
    assert (
        collect_successor_links(spark, *histories, block_size=block_size)
        == expected
        != set()
    )


def test_unrelated_tenants_and_temporary_absences_are_not_linked(spark):
    other_business = {
        "nome_fantasia": "Bar Azul",
        "logradouro": "DO PORTO",
        "numero": "9",
    }
    assert not collect_successor_links(
        spark,
        make_establishment_history(1, "1100", SHOP),
        make_establishment_history(
            2, "0011", SHOP | {"nome_fantasia": "Oficina Mecânica Rex"}
        ),
        make_establishment_history(3, "1101", other_business),
        make_establishment_history(4, "0011", other_business),
        make_establishment_history(5, "1000", {}),
        make_establishment_history(6, "0111", {}),
    )


def test_finds_known_successors_when_many_businesses_share_an_address(
    spark, no_broadcast
):
    rng = random.Random(4)

    def make_random_word() -> str:
        return "".join(rng.choices("ABCDEFGHILMNOPRSTUVZ", k=8))

    def make_random_business() -> dict:
        random_address = {
            "logradouro": make_random_word(),
            "numero": str(rng.randrange(999)),
        }
        address = {} if rng.random() < 1 / 3 else random_address
        return (
            SHOP
            | address
            | {"nome_fantasia": f"{make_random_word()} {make_random_word()}"}
        )

    mutations = [
        lambda old: {},
        lambda old: {"nome_fantasia": f"NOVA {old['nome_fantasia']}"},
        lambda old: {"nome_fantasia": old["nome_fantasia"][:-1].lower()},
        lambda old: {"logradouro": make_random_word(), "cep": None},
    ]
    histories, expected = [], set()
    for key in range(2, 1200, 2):
        old, new = make_random_business(), make_random_business()
        if key % 3 == 0:
            new = old | rng.choice(mutations)(old)
            expected.add((key, key + 1))
        histories += [
            make_establishment_history(key, "1100", old),
            make_establishment_history(key + 1, rng.choice(["0011", "0001"]), new),
        ]
    assert collect_successor_links(spark, *histories) == expected


def test_dump_links_are_one_to_one_from_removed_to_new_establishments(
    spark, large_data_dir
):
    sql = f"SELECT cnpj, [min(dump_month), max(dump_month)] FROM {CLEAN_RECORDS} GROUP BY cnpj"
    month_range_by_cnpj = dict(run_sql(large_data_dir, sql).fetchall())
    links = estimates.link_reregistered_establishments(spark, large_data_dir).collect()
    assert len({row.cnpj for row in links}) == len(links) > 0
    assert len({row.successor_cnpj for row in links}) == len(links)
    for row in links:
        assert (
            month_range_by_cnpj[row.cnpj][1]
            == row.last_seen_month
            < row.successor_first_month
        )
        assert month_range_by_cnpj[row.successor_cnpj][0] == row.successor_first_month
