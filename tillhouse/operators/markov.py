"""Conversion attribution using a first-order Markov chain fitted to complete journeys.

In such a chain, the conversion probability and the expected entries into each state equal their observed
values. A converting path through a state leaves it for the last time exactly once, so the conversions lost
by removing the state equal its entries times the probability of converting from it without returning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize

_ITERATIONS_PER_CHECKPOINT = 8


def compute_removal_effects(
    steps: DataFrame, tolerance: float = 1e-10, max_steps: int = 2_000
) -> DataFrame:
    """Compute each ``state``'s ``removal_effect`` and the conversion probability without it (``win_without``).

    The input has, per ``source`` (null at the start of a journey) and ``target``, the number of transitions
    (``steps``) and how many ended their journey in a conversion (``wins``). Effects are accurate to within
    ``tolerance``. Raises ``ArithmeticError`` if the chain does not converge within ``max_steps`` steps.
    """
    steps = materialize(steps)
    is_state_change = ~col("source").eqNullSafe(col("target"))
    states = steps.groupBy(col("target").alias("state")).agg(
        F.sum(when(is_state_change, col("steps"))).alias("entries"),
        F.sum(when(isnull("source"), col("steps"))).alias("starts"),
        F.sum("wins").alias("wins"),
    )
    journeys, conversions = states.agg(F.sum("starts"), F.sum("wins")).first()
    edges = steps.where(col("source") != col("target")).select(
        col("source").alias("state"), "target", "steps"
    )

    remaining_conversions = greatest(lit(conversions) - col("wins_lost"), lit(0.0))
    return _compute_lost_conversions(
        states, edges, tolerance * (conversions or 1), max_steps
    ).select(
        "state",
        try_divide(remaining_conversions, lit(journeys)).alias("win_without"),
        (1 - try_divide(remaining_conversions, lit(conversions))).alias(
            "removal_effect"
        ),
    )


def _compute_lost_conversions(
    states: DataFrame, edges: DataFrame, mass_tolerance: float, max_steps: int
) -> DataFrame:
    """Propagate each state's entries until they convert, drop off or return to it. A null state means converted."""
    out_edges = union_all([edges, states.select("state", col("wins").alias("steps"))])
    transitions = lookup_join(out_edges, states.select("state", "entries"), ["state"])
    transitions = materialize(
        transitions.selectExpr("state", "target", "steps / entries AS share")
    )

    distribution = states.selectExpr(
        "state AS origin", "state", "CAST(entries AS double) AS mass"
    )
    for _ in range(0, max_steps, _ITERATIONS_PER_CHECKPOINT):
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            distribution = (
                lookup_join(distribution, transitions, ["state"])
                .where(~col("target").eqNullSafe(col("origin")))
                .groupBy("origin", col("target").alias("state"))
                .agg(F.sum(col("mass") * coalesce("share", lit(1.0))).alias("mass"))
            )
        distribution = materialize(distribution)
        unabsorbed = (
            distribution.where(isnotnull("state"))
            .groupBy("origin")
            .agg(F.sum("mass").alias("mass"))
        )
        if unabsorbed.where(col("mass") > mass_tolerance).isEmpty():
            return distribution.where(isnull("state")).selectExpr(
                "origin AS state", "mass AS wins_lost"
            )
    raise ArithmeticError(f"the chain has not settled after {max_steps} steps")
