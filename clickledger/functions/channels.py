"""Rules that map a source and medium to a marketing channel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "direct"
OTHER = "other"
UNATTRIBUTED = "unattributed"

# All channels the standard rules can produce, in alphabetical order.
CHANNELS = (DIRECT, "organic_search", OTHER, "paid_search", "referral")

TRAFFIC_COLUMNS = ("source", "medium", "campaign")

# Placeholder for a missing source, medium or campaign in attribution output.
MISSING_TRAFFIC = "(unattributed)"


@dataclass(frozen=True)
class ChannelRule:
    """Assigns ``channel`` when all specified fields match (case-insensitive, no trimming)."""

    channel: str
    source: str | None = None
    medium: str | None = None

    def __post_init__(self) -> None:
        if self.source is None and self.medium is None:
            raise ValueError(
                f"the rule for {self.channel!r} needs a source or a medium"
            )

    def matches(self, source_col: str, medium_col: str) -> Column:
        """Build this rule's predicate on the given source and medium columns."""
        conditions = [
            F.lower(column) == expected.lower()
            for column, expected in (
                (source_col, self.source),
                (medium_col, self.medium),
            )
            if expected is not None
        ]
        return conditions[0] if len(conditions) == 1 else conditions[0] & conditions[1]


# The standard channel mapping; the first match wins.
STANDARD_RULES = (
    ChannelRule("paid_search", medium="cpc"),
    ChannelRule("organic_search", medium="organic"),
    ChannelRule("referral", medium="referral"),
    ChannelRule(DIRECT, source="(direct)", medium="(none)"),
)


def classify_channel(
    source: str = "source",
    medium: str = "medium",
    rules: Sequence[ChannelRule] = STANDARD_RULES,
) -> Column:
    """Return the channel of the first rule matching the two columns, or ``other``."""
    matches = [F.when(rule.matches(source, medium), rule.channel) for rule in rules]
    return F.coalesce(*matches, F.lit(OTHER))


def has_traffic_params() -> Column:
    """Check whether a flattened event has a source, medium or campaign; empty strings count."""
    return F.isnotnull(F.coalesce(*TRAFFIC_COLUMNS))


def has_acquisition_source() -> Column:
    """Check whether a raw export row has any non-null user acquisition field."""
    fields = (f"traffic_source.{field}" for field in ("source", "medium", "name"))
    return F.isnotnull(F.coalesce(*fields))


def acquisition_channel() -> Column:
    """Return the user acquisition channel of a raw export row, or null if unknown."""
    channel = classify_channel("traffic_source.source", "traffic_source.medium")
    return F.when(has_acquisition_source(), channel)


def fill_missing_traffic(column: str) -> Column:
    """Replace nulls in a traffic column with ``MISSING_TRAFFIC``."""
    return F.coalesce(column, F.lit(MISSING_TRAFFIC))


def fill_missing_channel(column: str | Column) -> Column:
    """Replace nulls in a channel column with ``unattributed``."""
    return F.coalesce(column, F.lit(UNATTRIBUTED))
