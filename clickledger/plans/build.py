"""Full build of the seven models from the export and the event log."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.totals import total
from clickledger.models.attribution import LOOKBACK_DAYS
from clickledger.models.feed import latest_copies
from clickledger.models.marts import summarize_channels, summarize_days
from clickledger.models.purchases import extract_purchases, number_purchases
from clickledger.models.staging import stage_events, unpack_params
from clickledger.models.touchpoints import extract_touchpoints
from clickledger.plans.history import History
from clickledger.plans.incremental import stage_attribution
from clickledger.sources.event_log import EventLog
from clickledger.sources.export import read_export
from clickledger.storage.files import Folder
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY, Draft, Warehouse

logger = logging.getLogger(__name__)

VIEW, TABLE = "view", "table"

_DEFINITION_FILE = "_project.json"


@dataclass(frozen=True)
class Model:
    """A named relation, defined as a transformation of a source or an upstream model.

    ``define`` is ``None`` for the attribution mart, which is written together with its history.
    """

    name: str
    stored_as: str
    input: str
    define: Callable[[DataFrame], DataFrame] | None
    revenue_column: str | None = None


# Transformations for the two views that depend only on journey events.
_JOURNEY_VIEWS = {
    "purchase_events": lambda events_df: number_purchases(extract_purchases(events_df)),
    "touchpoints": extract_touchpoints,
}


def _journey_view(
    name: str, revenue_column: str | None = None, **options: bool
) -> Model:
    def transform(staged_df: DataFrame) -> DataFrame:
        return _JOURNEY_VIEWS[name](unpack_params(staged_df), **options)

    return Model(name, VIEW, "staged_events", transform, revenue_column)


# Models are listed in dependency order.
MODELS = {
    model.name: model
    for model in (
        Model("staged_events", VIEW, "export", stage_events, "purchase_revenue"),
        _journey_view("purchase_events", "purchase_revenue"),
        # Registering a view does not scan the data, so its plan must handle traffic bursts.
        _journey_view("touchpoints", hourly=False),
        Model(
            "latest_streamed_events", VIEW, "event_log", latest_copies, "event_value"
        ),
        Model(ATTRIBUTION, TABLE, "staged_events", None, "purchase_revenue"),
        Model(DAILY, TABLE, ATTRIBUTION, summarize_days, "total_revenue"),
        Model(SUMMARY, TABLE, ATTRIBUTION, summarize_channels, "last_click_revenue"),
    )
}


@dataclass
class BuildResult:
    """The built, failed and skipped models of one build."""

    built: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def raise_for_failures(self) -> None:
        """Raise a ``RuntimeError`` listing the failed and skipped models if any model failed."""
        if self.failed:
            message = (
                f"failed models: {list(self.failed)}; skipped models: {self.skipped}"
            )
            raise RuntimeError(message) from next(iter(self.failed.values()))


class Project:
    """The standard models for one export and one event log, with marts stored in a warehouse.

    A build saves the project definition in the warehouse, so any later session or process can query
    all models by name after ``Project.open(warehouse).register()``, with or without a metastore.
    """

    def __init__(
        self,
        export: str,
        event_log: str,
        warehouse: Warehouse,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.lookback_days = lookback_days
        self.export = Folder(self.spark, export).uri()
        self.event_log = Folder(self.spark, event_log).uri()
        self._sources = {
            "export": cache(lambda: read_export(self.spark, export)),
            "event_log": cache(EventLog(self.spark, event_log).read),
        }

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Project":
        """Load the project whose views were last published in ``warehouse``."""
        return cls(
            warehouse=warehouse, **(warehouse.folder / _DEFINITION_FILE).read_json()
        )

    def building_in(self, warehouse: Warehouse) -> "Project":
        """Return a copy of this project that writes its marts to ``warehouse``."""
        return Project(self.export, self.event_log, warehouse, self.lookback_days)

    def save(self, draft: Draft) -> None:
        """Stage the project definition used to recreate the warehouse's views."""
        sources = {"export": self.export, "event_log": self.event_log}
        draft.place(_DEFINITION_FILE).write_json(
            sources | {"lookback_days": self.lookback_days}
        )

    def register(self) -> None:
        """Refresh the source file listings and register views and existing marts as temp views."""
        self._list_sources_afresh()
        for model in MODELS.values():
            if model.stored_as == VIEW or self.warehouse.has(model.name):
                self.relation(model.name).createOrReplaceTempView(model.name)

    def relation(self, name: str) -> DataFrame:
        """Return the DataFrame for the named source, stored table or view."""
        if name in self._sources:
            return self._sources[name]()
        model = MODELS[name]
        if model.stored_as == TABLE:
            return self.warehouse.read(name)
        return model.define(self.relation(model.input))

    def as_built(self, name: str) -> DataFrame:
        """Return a model right after a build, using the stored journey events where possible."""
        if name in _JOURNEY_VIEWS:
            return _JOURNEY_VIEWS[name](History(self.warehouse).events())
        return self.relation(name)

    def build(self, only: Collection[str] | None = None) -> BuildResult:
        """Publish views and overwrite tables for all models, or for those listed in ``only``.

        A failed model is reported and its downstream models are skipped; the rest still build.
        To stay consistent, the marts are committed together and all are skipped if one fails.
        A failed or interrupted build leaves the existing marts intact and is safe to retry.
        """
        if unknown_models := set(only or ()) - set(MODELS):
            raise ValueError(f"unknown models: {sorted(unknown_models)}")
        self._list_sources_afresh()
        result = BuildResult()
        with self.warehouse.change() as draft:
            for model in MODELS.values():
                if not only or model.name in only:
                    self._attempt(model, draft, result)
            if any(MODELS[name].stored_as == TABLE for name in result.failed):
                result.skipped += [name for name in result.built if name in draft.parts]
                result.built = [
                    name for name in result.built if name not in draft.parts
                ]
                draft.parts.clear()
            if "staged_events" in result.built:
                self.save(draft)
        return result

    def measure(self) -> DataFrame:
        """Return the row count and revenue of every model after a full build."""
        return reduce(DataFrame.union, map(self._measure, MODELS.values()))

    def measure_days(self) -> DataFrame:
        """Return event and touchpoint counts per event date, joined to the daily mart's metrics."""
        staged_df = self.relation("staged_events")
        views = {
            "events": staged_df,
            "touchpoints": extract_touchpoints(unpack_params(staged_df)),
        }
        event_counts_df, touchpoint_counts_df = (
            df.groupBy("event_date").agg(F.count("*").alias(name))
            for name, df in views.items()
        )
        daily_df = self.relation(DAILY).selectExpr(
            "purchase_date AS event_date",
            "total_purchases",
            "total_revenue",
            "channel_shift_purchases",
            "unattributed_purchases",
            "unattributed_revenue",
        )
        counts_df = event_counts_df.join(touchpoint_counts_df, "event_date", "left")
        return counts_df.join(daily_df, "event_date", "left").fillna(0)

    def _list_sources_afresh(self) -> None:
        """Invalidate the cached sources so all models share the same fresh file listing."""
        for source in self._sources.values():
            source.cache_clear()

    def _attempt(self, model: Model, draft: Draft, result: BuildResult) -> None:
        if model.input in result.failed or model.input in result.skipped:
            logger.warning(
                "skipped %s, because %s wasn't built", model.name, model.input
            )
            result.skipped.append(model.name)
            return
        try:
            self._publish(model, draft)
        except Exception as error:
            logger.error("could not build %s: %s", model.name, error)
            result.failed[model.name] = error
        else:
            logger.info("built %s %s", model.stored_as, model.name)
            result.built.append(model.name)

    def _publish(self, model: Model, draft: Draft) -> None:
        if model.stored_as == VIEW:
            self.relation(model.name).createOrReplaceTempView(model.name)
        elif model.name == ATTRIBUTION:
            stage_attribution(
                draft, self.relation("export"), self.lookback_days, "build"
            )
        else:
            input_store = draft if draft.has(model.input) else self.warehouse
            draft.write(model.name, model.define(input_store.read(model.input)))

    def _measure(self, model: Model) -> DataFrame:
        if model.name == "purchase_events":
            # Skip purchase numbering, which affects neither row count nor revenue.
            df = extract_purchases(History(self.warehouse).events())
        else:
            df = self.as_built(model.name)
        revenue = total(model.revenue_column) if model.revenue_column else F.lit(None)
        return df.agg(
            F.lit(model.name).alias("model"),
            F.lit(model.stored_as).alias("stored_as"),
            F.count("*").alias("row_count"),
            revenue.cast("double").alias("revenue"),
        )
