"""Query entry points that run each report against a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickledger.dataset import Dataset
from clickledger.functions.channels import DIRECT, ChannelRule
from clickledger.models.marts import summarize_channels
from clickledger.models.orders import distinct_orders
from clickledger.models.staging import stage_events, unpack_params
from clickledger.reports import (
    audience,
    journeys,
    multi_touch,
    overview,
    reach,
    trends,
    what_if,
)
from clickledger.reports.returns import net_revenue, return_on_spend
from clickledger.storage.scratch import materialize

# Shop-specific rules: a redirect from the payment page is direct rather than a referral, and four
# mediums that would be classified as "other" get their own channels.
SHOP_RULES = (
    ChannelRule(DIRECT, source="pay.shop.example"),
    *(
        ChannelRule(name, medium=name)
        for name in ("email", "social", "affiliate", "display")
    ),
)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily attribution metrics for the latest 14 dates that had a purchase."""
    return overview.get_latest_days(Dataset(spark, data_dir).daily)


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every channel, source, medium and campaign by its last-click revenue."""
    return overview.rank_channels(
        summarize_channels(Dataset(spark, data_dir).attribution)
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most recently ingested live events, deduplicated."""
    return overview.get_recent_events(Dataset(spark, data_dir).log)


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 25 campaigns by last-click revenue, with first click for comparison."""
    return overview.best_campaigns(Dataset(spark, data_dir).attribution)


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal last-click purchases, buyers and revenue at each level from overall to campaign."""
    return overview.roll_up_campaigns(Dataset(spark, data_dir).attribution)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each purchase equally among its touchpoints, and sum the credit per campaign."""
    dataset = Dataset(spark, data_dir)
    return multi_touch.linear_credit(dataset.purchases, dataset.touchpoints)


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay credit per day and channel, using a one-week half-life."""
    dataset = Dataset(spark, data_dir)
    return multi_touch.time_decay_credit(dataset.purchases, dataset.touchpoints)


def position_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position-based credit per channel: 40% first touch, 20% middle, 40% last touch."""
    dataset = Dataset(spark, data_dir)
    return multi_touch.position_credit(dataset.purchases, dataset.touchpoints)


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's last-click purchases with its assisted purchases."""
    dataset = Dataset(spark, data_dir)
    return multi_touch.count_assists(dataset.purchases, dataset.touchpoints)


def chronological_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's final touchpoint, including direct, and its last-click channel."""
    dataset = Dataset(spark, data_dir)
    return journeys.get_final_touchpoints(dataset.purchases, dataset.touchpoints)


def journey_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the touchpoint count, channel count and duration of each purchase's journey."""
    dataset = Dataset(spark, data_dir)
    return journeys.describe_journeys(dataset.purchases, dataset.touchpoints)


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by conversion path, with channels in order of first touch."""
    dataset = Dataset(spark, data_dir)
    return journeys.count_paths(dataset.purchases, dataset.touchpoints)


def unattributed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's unattributed purchases by the reason no touchpoint was credited."""
    dataset = Dataset(spark, data_dir)
    return journeys.explain_unattributed(dataset.purchases, dataset.events)


def approx_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from first click to purchase, per channel."""
    return journeys.purchase_lags(Dataset(spark, data_dir).attribution)


def channel_shift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate first-click and last-click channels to show credit shifts between models."""
    return what_if.shift_matrix(Dataset(spark, data_dir).attribution)


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's credit across lookback windows of 1, 7, 14 and 30 days."""
    dataset = Dataset(spark, data_dir)
    return what_if.compare_lookbacks(dataset.purchases, dataset.touchpoints)


def custom_channel_attribution(
    spark: SparkSession, data_dir: str, rules: Sequence[ChannelRule] = SHOP_RULES
) -> DataFrame:
    """Attribute purchases under extra channel rules that take precedence over the standard ones."""
    return what_if.credit_with_rules(Dataset(spark, data_dir).events, rules)


def new_vs_repeat_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each channel's credit between first-time and repeat purchases."""
    dataset = Dataset(spark, data_dir)
    return what_if.credit_by_buyer_type(dataset.purchases, dataset.touchpoints)


def acquisition_fallback_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each channel's gain if unattributed purchases fall back to the acquisition source."""
    dataset = Dataset(spark, data_dir)
    return what_if.credit_with_fallback(dataset.export, dataset.touchpoints)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases and revenue per day and channel with and without late-arriving events."""
    dataset = Dataset(spark, data_dir)
    return what_if.restate_with_late_events(
        dataset.events, unpack_params(stage_events(dataset.late_export))
    )


def rolling_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-click metrics per channel and calendar day, with rolling 14-day totals."""
    return trends.with_rolling_totals(
        trends.channel_days(Dataset(spark, data_dir).attribution)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of last-click revenue per channel from its trend and weekly seasonality."""
    return trends.forecast_revenue(
        trends.channel_days(Dataset(spark, data_dir).attribution)
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach item view, cart, checkout and purchase, per entry channel."""
    return audience.funnel_by_channel(Dataset(spark, data_dir).events)


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly buyers and revenue for cohorts defined by acquisition week and medium."""
    return audience.summarize_cohorts(Dataset(spark, data_dir).staged)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions each campaign reached."""
    return reach.campaign_reach(Dataset(spark, data_dir).touchpoints)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches per channel, and merge them into a rolling 14-day reach."""
    dataset = Dataset(spark, data_dir)
    sketches = reach.store_daily_sketches(
        dataset.touchpoints, dataset.scratch_path("reach")
    )
    return reach.rolling_reach(sketches)


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return on ad spend (ROAS) per campaign under six attribution models."""
    dataset = Dataset(spark, data_dir)
    return return_on_spend(dataset.purchases, dataset.touchpoints, dataset.costs)


def net_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct each refund from the channel that was credited with its order."""
    dataset = Dataset(spark, data_dir)
    return net_revenue(
        distinct_orders(materialize(dataset.attribution)), dataset.refunds
    )
