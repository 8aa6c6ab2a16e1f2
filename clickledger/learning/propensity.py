"""Purchase propensity scoring, trained on historical visitor behaviour."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS, classify_channel
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY, floor_div
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.touchpoints import is_tagged_view
from clickledger.storage.scratch import materialize

# Features per user and period. `remaining` is the time from an event to the end of its period.
_FEATURE_EXPRESSIONS = (
    "ln(count(*))",
    f"ln(bit_count(bit_or(shiftleft(1L, int(remaining DIV {DAY})))))",
    f"log1p(min(remaining) / {DAY})",
    *(
        f"log1p(count_if(event_name = '{name}'))"
        for name in (
            "session_start",
            "view_item",
            "add_to_cart",
            "begin_checkout",
            "purchase",
        )
    ),
    *(f"double(any(channel <=> '{name}'))" for name in CHANNELS),
)
_RIDGE_PENALTY = 0.01


def score_visitors(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return each recent visitor's purchase probability within the horizon and ``bought`` label.

    The last ``horizon_days`` of the data are held out. History before that cutoff is split into
    periods of the same length, and a logistic regression is trained on one period's features to
    predict a purchase in the next. It then scores the users of the last period before the cutoff,
    so no data from after the cutoff leaks into a score.
    """
    period_features = materialize(_build_period_features(events, horizon_days * DAY))
    score = _fit_propensity_model(period_features.filter("period < -1"))
    recent_visitors = period_features.filter("period = -1")
    return recent_visitors.select(
        USER_KEY, "recent_events", "bought", score.alias("score")
    )


def _build_period_features(events: DataFrame, period_micros: int) -> DataFrame:
    """Build one feature row per user and active period; the holdout is period 0."""
    cutoff = events.agg(
        F.unix_micros(F.max("event_timestamp")) - period_micros
    ).scalar()
    micros_since_cutoff = F.col("since_cutoff")
    window_sql = f"OVER (PARTITION BY {USER_KEY} ORDER BY period)"
    return (
        events.filter(F.isnotnull(USER_KEY))
        .withColumn("since_cutoff", F.unix_micros("event_timestamp") - cutoff)
        .withColumns(
            {
                "period": F.least(
                    floor_div(micros_since_cutoff, period_micros), F.lit(0)
                ),
                "remaining": period_micros
                - 1
                - F.pmod(micros_since_cutoff, F.lit(period_micros)),
                "channel": F.when(is_tagged_view(), classify_channel()),
            }
        )
        .groupBy(USER_KEY, "period")
        .agg(
            F.expr("count(*) AS recent_events"),
            F.expr(f"any({IS_PURCHASE}) AS buys"),
            F.expr(f"array({', '.join(_FEATURE_EXPRESSIONS)}) AS behaviour"),
        )
        .withColumn(
            "bought",
            F.expr(f"lead(if(buys, period, NULL)) {window_sql} <=> period + 1"),
        )
    )


def _fit_propensity_model(examples: DataFrame) -> Column:
    """Fit the probability of ``bought`` and return it as an expression over ``behaviour``."""
    n_examples, n_positives = examples.selectExpr(
        "count(*)", "count_if(bought)"
    ).first()
    if not 0 < n_positives < n_examples:
        return F.lit((n_positives + 0.5) / (n_examples + 1))
    training_data = examples.select(
        array_to_vector(F.col("behaviour")).alias("features"),
        F.expr("double(bought) AS label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        training_data
    )
    # Floating-point summation order varies between runs; round to six decimals for reproducibility.
    terms = (
        f"{weight:.6f}D * behaviour[{i}]" for i, weight in enumerate(model.coefficients)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
