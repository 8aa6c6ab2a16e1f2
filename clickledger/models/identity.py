"""Identity resolution: browsers linked directly or transitively by shared logins are one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.params import param_text
from clickledger.models.attribution import LOOKBACK_DAYS, attribute_clicks
from clickledger.operators.components import connected_components
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize

PERSON_KEY = "person_id"


class IdentityGraph:
    """An identity graph built from staged events. A person's id is their minimum user id."""

    def __init__(self, staged_events: DataFrame):
        login = F.nullif(param_text("login_id"), F.lit("")).alias("login")
        user_events = staged_events.filter(F.isnotnull(USER_KEY))
        self._sightings = materialize(user_events.select(USER_KEY, login).distinct())
        logins = self._sightings.filter("login IS NOT NULL")
        # Linking each browser to its account's minimum user id connects as much as all pairs would.
        accounts = Lookup(
            logins.groupBy("login").agg(F.min(USER_KEY).alias("least_user")), ["login"]
        )
        edges = accounts.join(logins).select(USER_KEY, "least_user")
        self._aliases = Lookup(
            connected_components(edges).toDF(USER_KEY, PERSON_KEY), [USER_KEY]
        )

    def identify(self, df: DataFrame) -> DataFrame:
        """Add the ``person_id`` for each row's user id; it is null if the user id is null."""
        return self._aliases.join(df, "left").withColumn(
            PERSON_KEY, F.coalesce(PERSON_KEY, USER_KEY)
        )

    def browsers(self) -> DataFrame:
        """Return one row per known user, with their person id and that person's browser count."""
        browser_counts = self._aliases.table.groupBy(PERSON_KEY).agg(
            F.expr("count(*) + 1 AS browsers")
        )
        users = self.identify(self._sightings.select(USER_KEY).distinct())
        return (
            Lookup(browser_counts, [PERSON_KEY])
            .join(users, "left")
            .fillna({"browsers": 1})
        )


def attribute_across_browsers(
    purchases: DataFrame,
    touchpoints: DataFrame,
    graph: IdentityGraph,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Attribute purchases across each buyer's browsers, alongside the same-browser last click."""
    touchpoints = materialize(touchpoints.drop("touchpoint_id"))
    per_browser = attribute_clicks(purchases, touchpoints, lookback_days).selectExpr(
        "purchase_event_id",
        "event_timestamp",
        "purchase_revenue",
        USER_KEY,
        "last_click_channel AS browser_last_click_channel",
    )
    resolved_purchases = graph.identify(materialize(per_browser))
    per_person = attribute_clicks(
        resolved_purchases, graph.identify(touchpoints), lookback_days, owner=PERSON_KEY
    )
    return per_person.selectExpr(
        "purchase_event_id",
        "event_timestamp AS purchase_timestamp",
        "purchase_revenue",
        PERSON_KEY,
        "first_click_channel",
        "first_click_timestamp",
        "last_click_channel",
        "last_click_timestamp",
        "browser_last_click_channel",
    )
