"""Tests for the iterative algorithms against brute-force Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array_join

from tests.staged import stage
from tests.support import SQL, assert_rows_equal, run_sql
from tillhouse.analytics.referrers import (
    count_journey_transitions,
    referrer_removal_effect,
)
from tillhouse.analytics.storefront import product_browse_rank
from tillhouse.operators import graphs
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.markov import compute_removal_effects
from tillhouse.plans.retail import open_retail


def ordered_events(folder, key, columns, condition):
    """Return the ``columns`` values of each non-null key's deduplicated events, sorted by timestamp, then value."""
    statement = f"""
        SELECT DISTINCT {key}, event_timestamp, {columns} FROM ({SQL["silver_clickstream"]})
        WHERE {key} IS NOT NULL AND event_timestamp IS NOT NULL AND {condition}
    """
    rows = sorted(tuple(row.values()) for row in run_sql(folder, statement).to_pylist())
    return [
        [row[2:] for row in group]
        for _, group in itertools.groupby(rows, key=lambda row: row[0])
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair,
        pair[::-1],
        ("x", None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


def solve_page_rank(nodes, weights):
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-7)


def test_browse_rank_matches_exact_page_rank(spark, awkward):
    sessions = ordered_events(
        awkward,
        "session_id",
        "product_id",
        "event_type = 'product_view' AND product_id NOTNULL",
    )
    weights = Counter(
        (a, b)
        for views in sessions
        for (a,), (b,) in itertools.pairwise(views)
        if a != b
    )
    nodes = sorted({product for views in sessions for (product,) in views})
    assert dict(product_browse_rank(spark, awkward).collect()) == solve_page_rank(
        nodes, weights
    )


def test_page_rank_handles_dangling_nodes_cycles_and_isolated_nodes(spark):
    weights = {
        ("a", "b"): 1,
        ("b", "a"): 1,
        ("c", "a"): 3,
        ("c", "end"): 1,
        ("d", "c"): 2,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()] + [(None, "lone", 1)]
    scores = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight bigint")
    )
    assert dict(scores.collect()) == solve_page_rank(
        ["a", "b", "c", "d", "end", "lone"], weights
    )


def test_page_rank_converges_quickly_despite_rank_sink(spark, monkeypatch):
    rng = random.Random(8)
    weights = Counter(tuple(rng.sample(range(60), 2)) for _ in range(600))
    weights.update([(60, 61), (61, 60), (0, 60)])
    calls, original_spread = [], graphs._spread

    def spy_on_spread(*args):
        calls.append(args)
        return original_spread(*args)

    monkeypatch.setattr(graphs, "_spread", spy_on_spread)
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint")
    )
    assert dict(scores.collect()) == solve_page_rank(range(62), weights)
    assert len(calls) <= 40


def solve_removal_effects(folder):
    """Compute exact removal effects by solving the Markov chain with and without each referrer."""
    start = object()
    converted = object()
    not_converted = object()
    transitions = defaultdict(Counter)
    for touchpoints in ordered_events(
        folder, "customer_id", "event_type = 'purchase', referrer", "referrer NOTNULL"
    ):
        state = start
        for is_purchase, referrer in touchpoints:
            transitions[state][referrer] += 1
            transitions[referrer][converted] += is_purchase
            state = start if is_purchase else referrer
        if state is not start:
            transitions[state][not_converted] += 1

    def solve_conversion_prob(removed_state):
        states = [state for state in transitions if state != removed_state]
        probs = np.array(
            [
                [
                    transitions[a][b] / transitions[a].total()
                    for b in (*states, converted)
                ]
                for a in states
            ]
        )
        return float(
            np.linalg.solve(np.eye(len(states)) - probs[:, :-1], probs[:, -1])[
                states.index(start)
            ]
        )

    referrers = [state for state in transitions if state is not start]
    return [
        (
            name,
            solve_conversion_prob(name),
            1 - solve_conversion_prob(name) / solve_conversion_prob(None),
        )
        for name in referrers
    ]


def test_removal_effects_match_exact_markov_chain_solution(spark, awkward):
    assert_rows_equal(
        referrer_removal_effect(spark, awkward), solve_removal_effects(awkward)
    )


def test_removal_effects_raise_when_not_converged(spark, awkward):
    transitions = count_journey_transitions(
        open_retail(spark, awkward).timed_events("customer_id", "referrer")
    )
    with pytest.raises(ArithmeticError, match="not settled"):
        compute_removal_effects(transitions, max_steps=1)


def test_removal_effect_is_null_without_purchases(spark, tmp_path):
    event = {
        "event_id": "e",
        "event_type": "search",
        "event_timestamp": "2025-03-04",
        "customer_id": "c",
    }
    folder = stage(tmp_path, clickstream=[{**event, "referrer": "social"}])
    assert_rows_equal(referrer_removal_effect(spark, folder), [("social", 0.0, None)])


@pytest.mark.parametrize("query", [product_browse_rank, referrer_removal_effect])
def test_empty_input_returns_no_rows(spark, empty, query):
    assert_rows_equal(query(spark, empty), [])


@pytest.mark.parametrize(
    "shelf_items", [2, 5, 100], ids=["most baskets large", "some large", "none large"]
)
def test_frequent_itemsets_match_brute_force_counts(spark, shelf_items):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample("abcdefghijk", size))
        for size in [1, 2, 3, 4] * 12 + [7, 9, 11]
    ]
    support_counts = Counter(
        "".join(itemset)
        for items in baskets
        for size in range(2, 12)
        for itemset in itertools.combinations(items, size)
    )
    expected = [
        (itemset, count) for itemset, count in support_counts.items() if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4

    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual_df = Baskets(
        spark.createDataFrame(rows, "basket int, item string"), 4, shelf_items
    ).frequent_sets()
    assert_rows_equal(actual_df.select(array_join("items", ""), "baskets"), expected)
