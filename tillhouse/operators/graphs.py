"""Iterative graph algorithms on DataFrames. Intermediate results are checkpointed to shared storage."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize

_ITERATIONS_PER_CHECKPOINT = 4
_EXTRAPOLATION_WINDOW = 4
# Extrapolation may not help on every graph. After this many checkpoints, use plain iteration, which always converges.
_MAX_EXTRAPOLATION_CHECKPOINTS = 25


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by undirected edges (``a``, ``b``) with its ``component``'s representative node.

    Each iteration contracts every node into its highest-priority neighbour and drops the resulting
    self-loops. Random priorities shrink any graph geometrically, including long chains (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    for iteration in itertools.count():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        representative = F.min(
            least(_node_priority("node", iteration), _node_priority("other", iteration))
        )
        labels = materialize(
            adjacency.groupBy("node").agg(representative["id"].alias("component"))
        )
        contractions.append(labels)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", labels), "b", labels))
        )
        if edges.isEmpty():
            break

    components = contractions.pop()
    for labels in reversed(contractions):
        components = _relabel(labels, "component", components)
    return components


def _node_priority(node: str, iteration: int) -> Column:
    """Rank nodes by hash. The first iteration ranks by id, collapsing every star centred on its smallest node."""
    rank = xxhash64(node, lit(iteration)) if iteration else lit(0)
    return struct(rank.alias("rank"), col(node).alias("id"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    renamed = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        lookup_join(rows, renamed, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    An edge with a null endpoint only declares its other endpoint as a node. Dangling nodes distribute their
    score uniformly. The residual shrinks by a factor of ``damping`` per iteration, and iteration stops once
    each score's remaining relative error is within ``tolerance``. Cycles and dense clusters converge slowest,
    so iteration periodically restarts from the combination of recent iterates that minimizes the residual.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges))
    shares = materialize(_build_transitions(edges, nodes))
    # Any initial values converge to the same scores, but weighted in-degree is already a close estimate.
    initial_scores = (
        "array(struct(1D + zeroifnull(inflow) AS score, 0D AS old)) AS recent"
    )
    results = nodes.selectExpr("id", "outflow IS NULL AS dead_end", initial_scores)
    for checkpoints in itertools.count():
        state = _compute_iteration_state(
            results,
            (
                min(checkpoints, _EXTRAPOLATION_WINDOW)
                if 0 < checkpoints <= _MAX_EXTRAPOLATION_CHECKPOINTS
                else 1
            ),
            damping,
        )
        if not state.nodes or state.movement * damping / (1 - damping) <= tolerance:
            score = col("recent")[0]["score"] / (state.total or 1)
            return nodes.join(results, "id").select("node", score.alias("score"))

        weights = _extrapolation_weights(state)
        extrapolated = sum(
            col("recent")[i]["score"] * weight for i, weight in enumerate(weights)
        )
        scores = results.select("id", extrapolated.alias("score"))
        # Hold the teleport term constant so that several iterations run as one query. The fixed point is unchanged.
        even_share = float(np.dot(weights, state.even_shares))
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            scores = _spread(shares, scores.select("id", "score"), damping, even_share)
        recent = F.slice(
            array_prepend("recent", struct("score", "old")), 1, _EXTRAPOLATION_WINDOW
        ).alias("recent")
        results = materialize(
            scores.join(results.drop("dead_end"), "id").select("id", "dead_end", recent)
        )


def _compute_iteration_state(
    results: DataFrame, window_size: int, damping: float
) -> Row:
    """Aggregate convergence and extrapolation statistics over all nodes for the latest ``window_size`` iterates.

    ``recent`` is ordered newest first. Each entry holds a ``score`` and the previous iteration's score, ``old``.
    """
    recent = [col("recent")[i] for i in range(window_size)]
    residuals = [
        try_divide(result["score"] - result["old"], recent[0]["score"])
        for result in recent
    ]
    teleport_probability = when(col("dead_end"), 1.0).otherwise(1 - damping)
    return results.agg(
        count("*").alias("nodes"),
        F.sum(recent[0]["score"]).alias("total"),
        F.max(F.abs(residuals[0])).alias("movement"),
        array(
            *[avg(result["score"] * teleport_probability) for result in recent]
        ).alias("even_shares"),
        array(*[array(*[F.sum(x * y) for y in residuals]) for x in residuals]).alias(
            "move_products"
        ),
    ).first()


def _extrapolation_weights(state: Row) -> list[float]:
    """Return the weights, summing to 1, that minimize the combined residual (reduced rank extrapolation).

    Linear updates preserve the fixed point. Weights that reduce the residual only by shrinking scores are rejected.
    """
    gram = np.array(state.move_products)
    teleport_terms = np.array(state.even_shares)
    # The residuals differ by orders of magnitude, so scale the system before solving it.
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-10 * np.eye(len(norms)), 1 / norms
        )
        / norms
    )
    weights /= weights.sum()
    return (
        weights.tolist() if weights @ teleport_terms > teleport_terms[0] / 2 else [1.0]
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted degrees (``outflow``, ``inflow``) and an ``id`` for cheaper iteration."""
    edges = edges.withColumn(
        "weight", when(isnotnull("source") & isnotnull("target"), col("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, outflow, inflow)"
    )
    degrees = [F.sum(name).alias(name) for name in ("outflow", "inflow")]
    nodes = endpoints.where(isnotnull("node")).groupBy("node").agg(*degrees)
    return nodes.withColumn("id", monotonically_increasing_id())


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) of each edge (``id``, ``to``).

    Zero-weight self-loops keep every node in the aggregation. Only these rows have a non-null ``dead_end``.
    """
    indexed = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    indexed = lookup_join(
        indexed, nodes.selectExpr("node AS target", "id AS to"), ["target"], "inner"
    )
    self_loops = nodes.selectExpr(
        "id", "id AS to", "0D AS share", "outflow IS NULL AS dead_end"
    )
    return union_all(
        [indexed.selectExpr("id", "to", "weight / outflow AS share"), self_loops]
    )


def _spread(
    shares: DataFrame, scores: DataFrame, damping: float, even_share: float
) -> DataFrame:
    """Run one iteration, returning each node's new ``score`` and ``old`` score. A hash join avoids sorting edges."""
    return (
        lookup_join(
            shares, scores.hint("shuffle_hash"), ["id"], "inner", match_nulls=True
        )
        .groupBy(col("to").alias("id"))
        .agg(
            F.max("dead_end").alias("dead_end"),
            (even_share + damping * F.sum(col("score") * col("share"))).alias("score"),
            F.max(when(isnotnull("dead_end"), col("score"))).alias("old"),
        )
    )
