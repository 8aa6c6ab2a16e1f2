"""Distinguish broken tagging from real changes in traffic.

Both affect the attribution reports, but with different symptoms. A real traffic shift changes the
channel mix without changing the event structure. Broken tagging drops a parameter, changes its
type, or misclassifies a named channel's traffic as ``other``.

Each *signal* is a daily share: of events that populate a parameter with a given value type, or of
touchpoints that belong to a channel. Its baseline level and spread come from the median and the
interquartile range of the preceding days. Days with a suspected break are excluded from the
baseline, so a break stays flagged until it is fixed. A key too rare for a daily test is still
flagged if it disappears permanently around the time a new key appears.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS, OTHER
from clickledger.functions.instants import shard_date
from clickledger.quality.diagnostics import profile_params
from clickledger.storage.scratch import materialize

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
# A channel mix change that lasts this long enters the baseline. A missing parameter never does.
BASELINE_RESET_DAYS = 28
# Maximum gap between a renamed key's last-seen date and its replacement's first-seen date.
RENAME_DAYS = 3

# A signal deviates if it moves by this many spreads and by this fraction of its baseline level.
MIN_DEVIATION_SCORE = 4.0
MIN_RELATIVE_CHANGE = 0.4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def detect_tagging_breaks(
    staged: DataFrame, touchpoints: DataFrame, retired_keys: Collection[str] = ()
) -> DataFrame:
    """Return one row per date with a ``verdict`` and the signal that best explains it.

    The verdict is ``tagging_break``, ``traffic_shift``, ``normal``, or ``learning`` while there is
    too little history. ``deviation`` is the signal's robust z-score against its baseline. Pass
    intentionally removed parameters in ``retired_keys`` to exclude them.
    """
    daily_signals = _coverage_signals(staged, retired_keys).unionByName(
        _mix_signals(touchpoints)
    )
    signals = _flag_renamed_params(materialize(_score_signals(daily_signals)))
    param_missing = "kind = 'parameter' AND (renamed OR deviates AND deviation < 0)"
    channel_dropped = "any(kind = 'channel' AND deviates AND deviation < 0)"
    other_spiked = f"any(kind = '{OTHER}' AND deviates AND deviation > 0)"
    verdict = f"""
        CASE
            WHEN count(deviation) = 0 THEN 'learning'
            WHEN any({param_missing}) OR ({channel_dropped} AND {other_spiked}) THEN 'tagging_break'
            WHEN any(kind != 'parameter' AND deviates) THEN 'traffic_shift'
            ELSE 'normal'
        END AS verdict
    """
    priority = f"struct({param_missing}, kind != 'parameter' AND deviates, abs(deviation), signal)"
    details = "struct(signal, observed_share, expected_share, deviation)"
    top_signal = f"max_by({details}, {priority}) FILTER (WHERE deviation IS NOT NULL) AS strongest"
    return (
        signals.groupBy("event_date")
        .agg(F.expr(verdict), F.expr(top_signal))
        .select("event_date", "verdict", "strongest.*")
    )


def _coverage_signals(staged: DataFrame, retired_keys: Collection[str]) -> DataFrame:
    unpivot_expr = """
        stack(2,
            concat('text parameter ', param_key), text_values,
            concat('integer parameter ', param_key), int_values
        ) AS (signal, hits)
    """
    active_params = profile_params(staged).filter(
        ~F.col("param_key").isin(*retired_keys)
    )
    return active_params.selectExpr(
        "event_date", "'parameter' AS kind", "day_events AS trials", unpivot_expr
    )


def _mix_signals(touchpoints: DataFrame) -> DataFrame:
    """Build signals for ``other`` among all touchpoints and each named channel among named ones.

    This keeps a real spike in ``other``, such as a newsletter, from affecting the named shares.
    """
    named_channels = [channel for channel in CHANNELS if channel != OTHER]
    stack_rows = [
        f"'channel', 'channel {name}', {name}, {' + '.join(named_channels)}"
        for name in named_channels
    ]
    stack_rows.append(f"'{OTHER}', 'channel {OTHER}', {OTHER}, {' + '.join(CHANNELS)}")
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, signal, hits, trials)"
    return (
        touchpoints.groupBy("event_date")
        .agg(*(F.expr(f"count_if(channel = '{name}') AS {name}") for name in CHANNELS))
        .selectExpr("event_date", unpivot_expr)
        .filter("trials > 0")
    )


def _score_signals(signals: DataFrame) -> DataFrame:
    """Compute ``expected_share``, ``deviation`` and ``deviates`` per signal and day.

    A day's baseline depends on how earlier days were scored, so each signal's days are folded in
    date order. The collected array is bounded by the number of calendar days.
    """
    day_struct = "struct(event_date, least(hits / trials, 1) AS observed_share, trials)"
    initial_state = F.expr("""named_struct(
        'baseline', CAST(array() AS ARRAY<DOUBLE>),
        'suspect_days', 0,
        'scored', CAST(array() AS ARRAY<STRUCT<event_date: STRING, observed_share: DOUBLE,
            expected_share: DOUBLE, deviation: DOUBLE, deviates: BOOLEAN>>)
    )""")

    def update_state(state: Column, scored: Column) -> Column:
        in_break_direction = (scored.deviation > 0) == (F.col("kind") == OTHER)
        suspect_days = F.when(
            scored.deviates & in_break_direction, state.suspect_days + 1
        ).otherwise(0)
        is_baseline_day = (suspect_days == 0) | (
            (F.col("kind") != "parameter") & (suspect_days > BASELINE_RESET_DAYS)
        )
        new_baseline = F.slice(
            F.array_prepend(state.baseline, scored.observed_share), 1, BASELINE_DAYS
        )
        return F.struct(
            F.when(is_baseline_day, new_baseline)
            .otherwise(state.baseline)
            .alias("baseline"),
            suspect_days.alias("suspect_days"),
            F.array_append(state.scored, scored).alias("scored"),
        )

    def process_day(state: Column, day: Column) -> Column:
        return F.aggregate(
            F.array(_score_against_baseline(F.sort_array(state.baseline), day)),
            state,
            update_state,
        )

    return (
        signals.groupBy("kind", "signal")
        .agg(F.expr(f"sort_array(collect_list({day_struct})) AS days"))
        .select(
            "kind",
            "signal",
            F.inline(F.aggregate("days", initial_state, process_day).scored),
        )
    )


def _score_against_baseline(baseline: Column, day: Column) -> Column:
    """Score one day of a signal against a sorted array of baseline shares."""

    def quantile(fraction: float) -> Column:
        position = fraction * (F.size(baseline) - 1)
        lower, upper = (
            F.get(baseline, round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + position % 1 * (upper - lower)

    expected = F.when(F.size(baseline) >= MIN_BASELINE_DAYS, quantile(0.5))
    # Combine day-to-day variation with the sampling error for this day's sample size.
    spread = F.hypot(
        (quantile(0.75) - quantile(0.25)) / _NORMAL_IQR,
        F.sqrt((expected * (1 - expected) + 1 / day.trials) / day.trials),
    )
    change = day.observed_share - expected
    threshold = F.greatest(MIN_DEVIATION_SCORE * spread, MIN_RELATIVE_CHANGE * expected)
    return F.struct(
        day.event_date.alias("event_date"),
        day.observed_share.alias("observed_share"),
        expected.alias("expected_share"),
        (change / spread).alias("deviation"),
        (F.abs(change) >= threshold).alias("deviates"),
    )


def _flag_renamed_params(signals: DataFrame) -> DataFrame:
    """Add ``renamed``: true once an established parameter has disappeared as a new one appeared."""
    observed_params = signals.filter("kind = 'parameter' AND observed_share > 0")
    param_history = observed_params.groupBy("signal").agg(
        F.min(shard_date("event_date")).alias("born"),
        F.max(shard_date("event_date")).alias("last_seen"),
        F.count("*").alias("days_seen"),
        F.expr("min_by(deviation IS NOT NULL, event_date) AS is_new"),
    )
    candidate_dates = param_history.filter("is_new").selectExpr(
        f"explode(sequence(born - {RENAME_DAYS}, born + {RENAME_DAYS})) AS last_seen"
    )
    replaced_params = param_history.filter(f"days_seen >= {MIN_BASELINE_DAYS}").join(
        candidate_dates.distinct(), "last_seen", "left_semi"
    )
    is_renamed = (shard_date("event_date") > F.col("last_seen")).eqNullSafe(True)
    return signals.join(replaced_params, "signal", "left").withColumn(
        "renamed", is_renamed
    )
