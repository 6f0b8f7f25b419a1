"""Test connected components against plain Python and PageRank against a linear solver."""

import random

import numpy as np
import pytest

from regtrail.analytics.related import find_company_groups
from regtrail.operators.graph import (
    compute_component_labels,
    connected_components,
    page_rank,
)
from regtrail.queries import reports
from regtrail.queries.reports_sql import CODE_SWITCHES
from regtrail.storage.scratch import get_shared_folder
from tests.support import to_multiset, make_df, make_record, run_sql


def test_connected_components_on_chains_stars_and_isolated_nodes(spark):
    node_ids = [f"{i:04d}" for i in range(330)]
    random.Random(1).shuffle(node_ids)
    chain = node_ids[:200]
    star = node_ids[200:320]
    pair = node_ids[320:322]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    components = [chain, star, pair, *([node] for node in node_ids[322:])]
    nodes_df = make_df(spark, "node string", [(node,) for node in node_ids])
    result_df = connected_components(
        nodes_df, make_df(spark, "a string, b string", edges)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def reference_pagerank(nodes: list[str], edges: list[tuple]) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1 / len(nodes)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions, teleport))
    )


def test_page_rank_matches_linear_system_solution(spark):
    edges = [("a", "b", 1.0), ("b", "a", 0.01), ("b", "c", 0.99), ("d", "c", 1.0)]
    ranks_df = page_rank(
        make_df(spark, "node string", "abcde"),
        make_df(spark, "node string, target string, share double", edges),
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_pagerank(list("abcde"), edges), abs=1e-11
    )


def test_iterative_algorithms_keep_one_scratch_table_each(spark, no_broadcast):
    scratch_dir = get_shared_folder(spark) / "scratch"
    initial_table_count = len(scratch_dir.child_names())
    ring = [(str(i), str((i + 1) % 20)) for i in range(20)]
    labels_df = compute_component_labels(make_df(spark, "a string, b string", ring))
    edges_df = make_df(
        spark, "node string, target string, share double", [(*e, 1.0) for e in ring]
    )
    ranks_df = page_rank(edges_df.select("node"), edges_df)
    assert len(scratch_dir.child_names()) == initial_table_count + 2
    assert labels_df.select("label").distinct().count() == 1
    assert [row.score for row in ranks_df.collect()] == pytest.approx([0.05] * 20)


def test_empty_graph_returns_no_rows(spark):
    nodes_df = make_df(spark, "node string", [])
    assert (
        connected_components(nodes_df, make_df(spark, "a string, b string", [])).count()
        == 0
    )
    assert page_rank(
        nodes_df, make_df(spark, "node string, target string, share double", [])
    ).isEmpty()


def test_code_flow_rank(spark, data_dir):
    ((codes,),) = run_sql(
        data_dir, "SELECT list(DISTINCT cnae) FROM monthly_pairs"
    ).fetchall()
    edges = [(*row[:2], row[4]) for row in run_sql(data_dir, CODE_SWITCHES).fetchall()]
    actual = dict(reports.code_flow_rank(spark, data_dir).collect())
    assert actual == pytest.approx(reference_pagerank(codes, edges), abs=1e-11)


def test_groups_companies_by_shared_contacts_ignoring_placeholders(spark):
    # Synthetic email addresses and phone numbers.
    contacts = [
        {"correio_eletronico": " Office@Firm.example"},
        {
            "correio_eletronico": "office@firm.example",
            "ddd_1": "11",
            "telefone_1": "5550-0001",
        },
        {"ddd_2": "(11)", "telefone_2": "55500001"},
        {"ddd_1": "1", "telefone_1": "155500001"},
        {"correio_eletronico": "none", "ddd_1": "11", "telefone_1": "00000000"},
        {"correio_eletronico": "none", "ddd_1": "11", "telefone_1": "00000000"},
    ]
    rows = [
        make_record(f"{i:08d}000100", "1", **fields)
        for i, fields in enumerate(contacts)
    ]
    groups = find_company_groups(make_df(spark, "establishments", rows)).collect()
    assert sorted(tuple(map(int, row)) for row in groups) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ]
