"""Tests for the graph operators against brute-force results."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import to_sorted_tuples
from tests.inputs import make_df
from turnwise.functions.tags import OUTCOMES
from turnwise.operators.absorption import compute_absorption
from turnwise.operators.components import connected_components
from turnwise.operators.shortest_paths import find_shortest_paths
from turnwise.plans.routes.flows import flow_outcome_probabilities, build_session_routes
from turnwise.sources.tables import read_table

EDGE_SCHEMA = "source string, target string"
TRANSITION_SCHEMA = "source string, target string, ending string, weight long"


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(
    spark, small_slices
):
    chain = [f"chain{i:03}" for i in range(100)]
    random.Random(0).shuffle(chain)
    leaves = [f"ray{i}" for i in range(100)]
    components = [chain, [*leaves, "ray5 hub"], ["x", "y", "z"], ["self"], ["lone"]]
    edges = [
        *pairwise(chain),
        *[(leaf, "ray5 hub") for leaf in leaves],
        *pairwise("xyzxy"),
    ]
    edges += [("self", "self"), ("lone", None), ("x", "x"), (None, None)]
    expected = sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    assert (
        to_sorted_tuples(connected_components(make_df(spark, edges, EDGE_SCHEMA)))
        == expected
    )


def test_shortest_paths_have_no_hop_limit_and_break_ties_by_smallest_predecessor(spark):
    chain = [f"n{i:02}" for i in range(17)]
    edges = [
        *pairwise(chain),
        ("n05", "n05"),
        ("n09", "n00"),
        ("a", "n01"),
        ("unreached", "n03"),
    ]
    start_nodes_df = make_df(spark, [("n00",), ("a",)], "node string")
    multi_hop_paths = [
        (node, hops, via) for hops, (via, node) in enumerate(pairwise(chain[1:]), 2)
    ]
    expected = [("a", 0, None), ("n00", 0, None), ("n01", 1, "a"), *multi_hop_paths]
    assert (
        to_sorted_tuples(
            find_shortest_paths(make_df(spark, edges, EDGE_SCHEMA), start_nodes_df)
        )
        == expected
    )


def test_markov_chain_absorption_matches_hand_computed_values(spark):
    transitions = [
        ("a", "b", None, 1),
        ("a", None, "won", 3),
        ("b", "a", None, 1),
        ("b", None, "lost", 3),
        ("c", None, "won", 5),
    ]
    actual_df = compute_absorption(
        make_df(spark, transitions, TRANSITION_SCHEMA), ["won", "lost"]
    )
    metrics_by_node = {node: metrics for node, *metrics in actual_df.collect()}
    assert metrics_by_node["a"] == pytest.approx([4 / 5, 1 / 5, 4 / 3], abs=1e-10)
    assert metrics_by_node["b"] == pytest.approx([1 / 5, 4 / 5, 4 / 3], abs=1e-10)
    assert metrics_by_node["c"] == [1, 0, 1]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_outcome_probabilities_match_linear_system_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sessions = build_session_routes(
        read_table(spark, data_dir, "conversation_list")
    ).collect()
    flows = sorted({flow for session in sessions for flow in session.route})
    counts = np.zeros((len(flows), len(flows) + len(OUTCOMES)))
    for session in sessions:
        states = [
            *map(flows.index, session.route),
            len(flows) + OUTCOMES.index(session.outcome),
        ]
        for transition in pairwise(states):
            counts[transition] += 1
    transient_probs, absorbing_probs = np.hsplit(
        counts / counts.sum(axis=1, keepdims=True), [len(flows)]
    )
    expected = np.linalg.solve(
        np.eye(len(flows)) - transient_probs,
        np.c_[absorbing_probs, np.ones(len(flows))],
    )

    probabilities_df = flow_outcome_probabilities(spark, data_dir)
    assert probabilities_df.columns == [
        "flow_name",
        *[f"p_{outcome}" for outcome in OUTCOMES],
        "expected_moves",
    ]
    actual = to_sorted_tuples(probabilities_df)
    assert [row[0] for row in actual] == flows
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-9)
