"""Absorption probabilities and expected steps to absorption for an absorbing Markov chain.

Solves X = R + Q X, where Q holds the transition probabilities between transient nodes and R the
one-step absorption probabilities. A column of ones in R gives the expected steps. Only non-negative
numbers are added and multiplied, so an unreachable absorbing state has probability exactly 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from turnwise.operators.skew import null_safe_join
from turnwise.storage.scratch import materialize

TOLERANCE = 1e-12

_STEPS_PER_CHECKPOINT = 8


def compute_absorption(
    transitions: DataFrame, absorbing_states: Sequence[str]
) -> DataFrame:
    """Return, per ``node``, one probability column per absorbing state and the expected ``steps``.

    ``transitions`` has one row per ``source`` and either a ``target`` node or an ``ending``
    (absorbing state), with a ``weight``. An absorbing state must be reachable from every node.
    Each fixed-point iteration is one join and one aggregation. Iteration stops once every node's
    unabsorbed probability is at most ``TOLERANCE``.
    """
    out_weights = transitions.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = (col("weight") / col("leaving")).alias("chance")
    transition_probs = materialize(
        null_safe_join(transitions, out_weights, ["source"]).select(
            "source", "target", "ending", probability
        )
    )
    value_cols = [*absorbing_states, "steps", "walking"]
    direct_absorption = materialize(
        transition_probs.groupBy(col("source").alias("node")).agg(
            *[
                F.sum(when(col("ending") == state, col("chance")).otherwise(0.0)).alias(
                    state
                )
                for state in absorbing_states
            ],
            lit(1.0).alias("steps"),
            lit(0.0).alias("walking"),
        )
    )
    transient_probs = transition_probs.filter(col("ending").isNull()).withColumnRenamed(
        "target", "node"
    )
    weighted_exprs = [(col("chance") * col(name)).alias(name) for name in value_cols]
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    solution = direct_absorption.withColumn("walking", lit(1.0))
    while not solution.filter(col("walking") > TOLERANCE).isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            propagated = null_safe_join(transient_probs, solution, ["node"]).select(
                "source", *weighted_exprs
            )
            solution = (
                direct_absorption.union(propagated).groupBy("node").agg(*sum_exprs)
            )
        solution = materialize(solution)
    return solution.drop("walking")
