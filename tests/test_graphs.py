"""Tests for graph jobs against brute-force reference implementations.

Covers realistic data and graphs that need many iterations to converge.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tellerline.graphs.chains import find_marked_subtrees
from tellerline.graphs.components import connected_components
from tellerline.graphs.reach import earliest_arrivals
from tellerline.plans.clients.reports import duplicate_client_groups
from tellerline.plans.ledger import network
from tellerline.sources.tables import ACCOUNTS, CLIENTS, LEDGER
from tests.building import read_rows
from tests.comparing import assert_same_rows, collect_sorted


def reference_connected_components(edges):
    """Return (node, lowest ID in its component, component size) using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    assignments = {}
    for start in sorted(neighbours):
        if start in assignments:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        assignments |= {node: (node, start, len(component)) for node in component}
    return assignments.values()


def reference_earliest_arrivals(edges, origins):
    reached = set(origins)
    for time, source, target in sorted(set(edges)):
        if source in reached and target not in reached:
            reached.add(target)
            yield target, time, source


def read_payment_edges(data_dir):
    edge_columns = ("transaction_id", "from_account_id", "to_account_id")
    ledger = read_rows(data_dir, LEDGER)
    return {
        tuple(row[column] for column in edge_columns)
        for row in ledger
        if row["amount"] > 0
    }


def test_transfer_network_groups(spark, bank):
    edges = [
        (row["from_account_id"], row["to_account_id"])
        for row in read_rows(bank, LEDGER)
    ]
    assert_same_rows(
        network.transfer_network_groups(spark, bank),
        reference_connected_components(edges),
    )


@pytest.mark.usefixtures("cramped")
def test_connected_components_on_long_path_star_and_self_loop(spark):
    path = [(n, n + 1) for n in range(-100, 100)]
    edges = path + [(999, n) for n in range(200, 320)] + [(7000, 7000)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert_same_rows(
        connected_components(edges_df), reference_connected_components(edges)
    )


def test_duplicate_client_groups(spark, bank):
    clients_by_key, edges = defaultdict(list), []
    for row in read_rows(bank, CLIENTS):
        text_fields = (
            row[column] or "" for column in ("first_name", "last_name", "email")
        )
        first_name, last_name, email = (text.strip(" ").lower() for text in text_fields)
        phone = re.sub("[^0-9]", "", row["mobile_phone"] or "")
        edges.append((row["client_id"], row["client_id"]))
        for match_key in (
            (first_name, last_name, "phone", phone),
            (first_name, last_name, "email", email),
        ):
            if all(match_key):
                edges += [
                    (row["client_id"], other_id)
                    for other_id in clients_by_key[match_key]
                ]
                clients_by_key[match_key].append(row["client_id"])
    assert_same_rows(
        duplicate_client_groups(spark, bank), reference_connected_components(edges)
    )


def test_account_flow_rank_is_within_one_percent_of_exact_pagerank(spark, bank):
    edge_counts = Counter(
        (source, target)
        for _, source, target in read_payment_edges(bank)
        if source != target
    )
    ids = sorted({node for edge in edge_counts for node in edge})
    node_index = {node: n for n, node in enumerate(ids)}
    num_nodes = len(ids)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for (source, target), count in edge_counts.items():
        transition_matrix[node_index[source], node_index[target]] = count
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )

    nodes, scores = zip(*collect_sorted(network.account_flow_rank(spark, bank)))
    assert list(nodes) == ids
    np.testing.assert_allclose(scores, expected, rtol=0.01)


def test_trace_funds(spark, bank):
    blocked_ids = {
        row["client_id"]
        for row in read_rows(bank, CLIENTS)
        if row["status"] == "blocked"
    }
    accounts = read_rows(bank, ACCOUNTS)
    origins = {row["account_id"] for row in accounts if row["client_id"] in blocked_ids}
    assert_same_rows(
        network.trace_funds(spark, bank),
        reference_earliest_arrivals(read_payment_edges(bank), origins),
    )


@pytest.mark.usefixtures("cramped")
def test_earliest_arrivals_respects_time_order_on_long_path(spark):
    rng = random.Random(2)
    path = [(10 * n, n, n + 1) for n in range(140)]
    random_edges = [
        (10 * n + 5, rng.randrange(140), rng.randrange(200, 230))
        for n in range(0, 140, 3)
    ]
    edges = path + random_edges + path[:5]
    edges_df = spark.createDataFrame(edges, "time bigint, source bigint, target bigint")
    assert_same_rows(
        earliest_arrivals(edges_df, spark.range(1)),
        reference_earliest_arrivals(edges, [0]),
    )


def test_marks_propagate_through_chains_and_cycles(spark):
    chain = [(n, n - 1, n == 3) for n in range(1, 70)]
    unmarked_cycle = [(100, 101, False), (101, 100, False), (102, 102, False)]
    marked_cycle = [
        (200, 201, False),
        (201, 202, True),
        (202, 200, False),
        (203, 200, False),
    ]
    edges = chain + unmarked_cycle + marked_cycle
    edges_df = spark.createDataFrame(
        edges, "node bigint, parent bigint, marked boolean"
    )
    assert_same_rows(
        find_marked_subtrees(edges_df),
        [(n,) for n in (*range(3, 70), *range(200, 204))],
    )
