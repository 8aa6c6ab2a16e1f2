"""Keys for export events, which have no ID in the source data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.instants import format_utc_timestamp

USER_KEY = "user_pseudo_id"

# Session IDs are start times in seconds and can collide across users, so the key includes the user.
SESSION_KEY = (USER_KEY, "ga_session_id")


def event_key() -> Column:
    """Build a staged event's non-unique ``user::UTC time::bundle ID`` key; null without a user."""
    bundle = F.expr("string(coalesce(event_bundle_sequence_id, 0))")
    return F.concat(
        USER_KEY,
        F.lit("::"),
        format_utc_timestamp("event_timestamp"),
        F.lit("::"),
        bundle,
    )
