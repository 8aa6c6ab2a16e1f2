"""Daily and channel reporting marts, both derived from the attribution mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS, UNATTRIBUTED
from clickledger.functions.totals import purchase_totals
from clickledger.models.attribution import CLICK_MODELS, IS_ATTRIBUTED

CREDIT_KEY = ("channel", *TRAFFIC_COLUMNS)


def summarize_days(attribution: DataFrame) -> DataFrame:
    """Aggregate total, per-model and unattributed purchases and revenue by export date.

    A *channel shift* is an attributed purchase whose first and last click differ in channel.
    """
    is_shifted = F.expr(
        f"{IS_ATTRIBUTED} AND first_click_channel != last_click_channel"
    )
    return attribution.groupBy("purchase_date").agg(
        *purchase_totals("total_"),
        *purchase_totals("first_click_", F.isnotnull("first_click_timestamp")),
        *purchase_totals("last_click_", F.isnotnull("last_click_timestamp")),
        F.count_if(is_shifted).alias("channel_shift_purchases"),
        *purchase_totals(
            "unattributed_", F.expr(f"first_click_channel = '{UNATTRIBUTED}'")
        ),
    )


def summarize_channels(attribution: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compare both models by channel, source, medium and campaign, using attributed rows only."""
    return compare_models(attribution.filter(IS_ATTRIBUTED), CREDIT_KEY, per)


def compare_models(
    attribution: DataFrame, click_fields: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the purchases and revenue each model credits to each value of ``click_fields``.

    ``per`` lists additional purchase columns to group by. Each purchase is unpivoted to one row
    per model, so a single aggregation replaces two aggregations and an outer join.
    """
    stack_args = ", ".join(
        f"'{model}', " + ", ".join(f"{model}_{field}" for field in click_fields)
        for model in CLICK_MODELS
    )
    totals = [
        aggregate
        for model in CLICK_MODELS
        for aggregate in purchase_totals(f"{model}_", F.expr(f"model = '{model}'"))
    ]
    stack_sql = f"stack({len(CLICK_MODELS)}, {stack_args}) AS (model, {', '.join(click_fields)})"
    return (
        attribution.selectExpr(*per, "purchase_revenue", stack_sql)
        .groupBy(*per, *click_fields)
        .agg(*totals)
    )
