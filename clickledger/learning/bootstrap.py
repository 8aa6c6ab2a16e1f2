"""Bootstrap confidence intervals for the gap between first-click and last-click attribution."""

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS
from clickledger.functions.hashing import hash_to_uniform
from clickledger.functions.identifiers import USER_KEY
from clickledger.models.attribution import CLICK_MODELS, IS_ATTRIBUTED


def gap_intervals(
    attribution: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return last-click minus first-click purchase share per channel, with a confidence interval.

    A user's purchases aren't independent, so resampling is done at the user level. The Poisson
    bootstrap gives each user a Poisson(1) weight per resample, which needs no coordination between
    tasks (Chamandy et al., 2012). Resampled rows are aggregated map-side and never shuffled.
    """
    count_exprs = {
        f"{model}_{channel}": F.count_if(F.expr(f"{model}_channel = '{channel}'"))
        for channel in CHANNELS
        for model in CLICK_MODELS
    }
    count_exprs["purchases"] = F.count("*")
    by_user = attribution.filter(IS_ATTRIBUTED).groupBy(USER_KEY)

    # Resample 0 is the original, unweighted data.
    totals = (
        by_user.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("resample", F.expr(f"explode(sequence(0, {num_resamples}))"))
        .withColumn("draw", hash_to_uniform(seed, USER_KEY, "resample"))
        .withColumn(
            "times", F.when(F.col("resample") == 0, 1).otherwise(_poisson_count("draw"))
        )
        .groupBy("resample")
        .agg(*(F.expr(f"sum(times * {name}) AS {name}") for name in count_exprs))
    )
    stack_args = ", ".join(
        f"'{name}', first_click_{name}, last_click_{name}" for name in CHANNELS
    )
    tail_prob = (1 - confidence) / 2
    return (
        totals.filter("purchases > 0")
        .selectExpr(
            "*", f"stack({len(CHANNELS)}, {stack_args}) AS (channel, opened, closed)"
        )
        .withColumn("gap", F.expr("(closed - opened) / purchases"))
        .groupBy("channel")
        .agg(
            F.expr("min_by(opened, resample) AS first_click_purchases"),
            F.expr("min_by(closed, resample) AS last_click_purchases"),
            F.expr("min_by(gap, resample) AS share_gap"),
            F.expr(
                f"percentile(gap, {tail_prob}) FILTER (WHERE resample > 0) AS gap_low"
            ),
            F.expr(
                f"percentile(gap, {1 - tail_prob}) FILTER (WHERE resample > 0) AS gap_high"
            ),
        )
        .filter("first_click_purchases + last_click_purchases > 0")
    )


def _poisson_count(uniform_col: str) -> Column:
    """Sample Poisson(1) by inverse CDF; the tail probability above 17 is below double precision."""
    cdf = list(accumulate(exp(-1) / factorial(k) for k in range(18)))
    cases = " ".join(
        f"WHEN {uniform_col} < {bound!r}D THEN {k}" for k, bound in enumerate(cdf)
    )
    return F.expr(f"CASE {cases} ELSE {len(cdf)} END")
