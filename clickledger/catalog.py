"""Registry of named dataset queries and reports on the stored attribution mart."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clickledger.learning.bootstrap import gap_intervals
from clickledger.models.orders import distinct_orders
from clickledger.quality import diagnostics
from clickledger.reports import journeys, overview, trends, what_if

# Reports that take the attribution mart as their only input.
MART_REPORT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "approx_purchase_lag": journeys.purchase_lags,
    "campaign_rollup": overview.roll_up_campaigns,
    "channel_shift_matrix": what_if.shift_matrix,
    "first_last_difference": diagnostics.compare_clicks,
    "model_gap_intervals": gap_intervals,
    "model_totals": diagnostics.totals_per_model,
    "purchase_dedup": distinct_orders,
    "revenue_forecast": lambda mart: trends.forecast_revenue(trends.channel_days(mart)),
    "rolling_channel_revenue": lambda mart: trends.with_rolling_totals(
        trends.channel_days(mart)
    ),
    "top_campaigns": overview.best_campaigns,
}

_PACKAGES = ("models", "plans", "ingest", "streaming", "reports", "quality", "learning")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"clickledger.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
