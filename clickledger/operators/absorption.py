"""Per-state conversion probabilities for an absorbing Markov chain of any size.

The probabilities solve ``x = b + P x``. Fixed-point iteration converges slowly when high-traffic
states form cycles, so the system is solved by the generalised conjugate residual method (Eisenstat,
Elman and Schultz, 1983). Its vectors are columns of a table with one row per state. Each iteration
is one join with the transitions, and only a few inner products are collected to the driver.

Any such method propagates values by only one transition per iteration, so linear chains, in which
every state has a single successor, are first collapsed by pointer jumping.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickledger.storage.scratch import materialize

# Number of search directions to retain before the solver restarts from the true residual.
MAX_SEARCH_DIRECTIONS = 40


class NotConvergedError(ArithmeticError):
    """Raised when the solver does not reach its tolerance within the iteration limit."""


def compute_absorption_probabilities(
    steps: DataFrame, tolerance: float = 1e-12, max_passes: int = 400
) -> DataFrame:
    """Compute ``(state, chance)`` from observed ``(state, next_state, converts, steps)`` counts.

    A null ``next_state`` ends the path, with a conversion if ``converts`` is true. Every state must
    be able to reach an absorbing state, which holds when the counts come from finite paths. Each
    resulting probability is within ``tolerance`` of the weighted mean over its state's successors.
    """
    transitions = _collapse_linear_chains(steps)
    # Weighting by visits makes the system positive definite, so each pass reduces the residual.
    visits = steps.groupBy("state").agg(F.expr("double(sum(steps)) AS weight"))
    outcomes = transitions.groupBy("state").agg(
        F.expr("sum(steps) AS leaving"),
        F.expr("sum(steps * int(converts)) / sum(steps) AS closing"),
    )
    states = visits.join(outcomes, "state").withColumn("chance", F.lit(0.0))
    states = states.withColumn("residual", F.col("closing"))
    num_directions = 0
    for _ in range(max_passes):
        states, metrics = _materialize_with_metrics(
            _apply_operator(states, transitions, "residual"), num_directions
        )
        converged = metrics["worst"] <= tolerance
        if converged and not num_directions:
            return states.selectExpr(
                "state", "least(1D, greatest(0D, chance)) AS chance"
            )
        if not converged:
            states = _update_solution(states, metrics, num_directions)
            num_directions = num_directions + 1
        if converged or num_directions == MAX_SEARCH_DIRECTIONS:
            states = _restart_solver(states, transitions)
            num_directions = 0
    raise NotConvergedError(
        f"the chances aren't within {tolerance} after {max_passes} passes"
    )


def _collapse_linear_chains(steps: DataFrame) -> DataFrame:
    """Return equivalent transitions with chains of single-successor states collapsed."""
    transitions, iteration = steps.withColumn("steps", F.col("steps").cast("double")), 0
    while True:
        # Drop self-loops, which only delay absorption without changing its probability.
        transitions = materialize(
            transitions.filter("state IS DISTINCT FROM next_state AND steps > 0")
        )
        single_successor_states = materialize(
            transitions.groupBy("state")
            .agg(
                F.expr("sum(steps) AS leaving"),
                F.expr(
                    "if(min(next_state) = max(next_state), min(next_state), NULL) AS successor"
                ),
            )
            .filter("successor IS NOT NULL")
        )
        chain_edges = single_successor_states.select("state", "successor").join(
            single_successor_states.selectExpr("state AS successor", "leaving"),
            "successor",
        )
        # Each iteration halves the chains. Only cycles outlast this limit; the solver handles them.
        if not iteration:
            max_iterations = chain_edges.count().bit_length()
        if iteration >= max_iterations or chain_edges.isEmpty():
            return transitions
        bypassed_edges = chain_edges.withColumnRenamed("successor", "next_state")
        next_transitions = transitions.toDF(
            *(f"then_{name}" for name in transitions.columns)
        )
        transitions = (
            transitions.join(bypassed_edges, ["state", "next_state"])
            .join(next_transitions, F.expr("next_state = then_state"))
            .selectExpr(
                "state",
                "then_next_state AS next_state",
                "then_converts AS converts",
                "steps * then_steps / leaving AS steps",
            )
            .unionByName(
                transitions.join(bypassed_edges, ["state", "next_state"], "left_anti")
            )
            .groupBy("state", "next_state", "converts")
            .agg(F.sum("steps").alias("steps"))
        )
        iteration += 1


def _apply_operator(
    states: DataFrame, transitions: DataFrame, vector_col: str
) -> DataFrame:
    """Add ``image``, the matrix-vector product ``(I - P) v`` for the vector in ``vector_col``."""
    successor_sums = (
        transitions.join(
            states.selectExpr("state AS next_state", f"{vector_col} AS value"),
            "next_state",
        )
        .groupBy("state")
        .agg(F.expr("sum(steps * value) AS onward"))
    )
    image = F.expr(f"{vector_col} - coalesce(onward, 0) / leaving")
    return (
        states.join(successor_sums, "state", "left")
        .withColumn("image", image)
        .drop("onward")
    )


def _materialize_with_metrics(
    states: DataFrame, num_directions: int
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize states, observing the max absolute residual and inner products with ``image``."""
    vector_cols = ["image", "residual", *(f"image_{i}" for i in range(num_directions))]
    observation = Observation()
    inner_products = (
        F.expr(f"sum(weight * image * {name}) AS {name}") for name in vector_cols
    )
    materialized = materialize(
        states.observe(
            observation, F.expr("max(abs(residual)) AS worst"), *inner_products
        )
    )
    return materialized, {name: value or 0.0 for name, value in observation.get.items()}


def _update_solution(
    states: DataFrame, metrics: dict[str, float], num_directions: int
) -> DataFrame:
    """Orthonormalize ``image`` against earlier images and take the residual-minimizing step."""
    coeffs = [metrics[f"image_{i}"] for i in range(num_directions)]
    squared_norm = metrics["image"] - sum(coeff**2 for coeff in coeffs)
    norm = math.sqrt(max(squared_norm, 1e-14 * metrics["image"]))
    step_size = metrics["residual"] / norm

    def gram_schmidt_sql(vector_col: str, prefix: str) -> str:
        terms = (f" - ({coeff!r}D) * {prefix}_{i}" for i, coeff in enumerate(coeffs))
        return (
            f"({vector_col}{''.join(terms)}) / {norm!r}D AS {prefix}_{num_directions}"
        )

    return (
        states.selectExpr(
            "*",
            gram_schmidt_sql("residual", "direction"),
            gram_schmidt_sql("image", "image"),
        )
        .withColumn(
            "chance", F.col("chance") + step_size * F.col(f"direction_{num_directions}")
        )
        .withColumn(
            "residual", F.col("residual") - step_size * F.col(f"image_{num_directions}")
        )
    )


def _restart_solver(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Drop the search directions and recompute the true residual to correct numerical drift."""
    solution = states.select("state", "weight", "leaving", "closing", "chance")
    residual = F.expr("closing - image")
    return materialize(
        _apply_operator(solution, transitions, "chance").withColumn(
            "residual", residual
        )
    )
