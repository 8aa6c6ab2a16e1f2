"""Test data builders. All users, logins, orders and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickledger.functions.instants import DAY, HOUR, MINUTE

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Noon on 15 March 2024, so that a 14-day lookback crosses the start of daylight saving.
NOON = 1_710_504_000_000_000

PAID = ("search.example", "cpc", "brand")
ORGANIC = ("search.example", "organic", "(organic)")
REFERRAL = ("blog.example", "referral", "(referral)")
DIRECT = ("(direct)", "(none)", "(direct)")
EMAIL = ("letter", "email", "weekly")
UNTAGGED = (None, None, None)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_PARAM_VALUE_TYPE = pa.struct({"string_value": _TEXT, "int_value": _LONG})
_EVENT_FIELDS = {
    "event_id": _TEXT,
    "event_timestamp": _TIME,
    "user_pseudo_id": _TEXT,
    "ga_session_id": _LONG,
    "event_name": _TEXT,
    "source": _TEXT,
    "medium": _TEXT,
    "campaign": _TEXT,
    "event_value": pa.float64(),
}
EXPORT_ARROW_SCHEMA = pa.schema(
    {
        "event_date": _TEXT,
        "event_timestamp": _LONG,
        "event_name": _TEXT,
        "user_pseudo_id": _TEXT,
        "user_first_touch_timestamp": _LONG,
        "event_bundle_sequence_id": _LONG,
        "traffic_source": pa.struct({"source": _TEXT, "medium": _TEXT, "name": _TEXT}),
        "ecommerce": pa.struct(
            {
                "transaction_id": _TEXT,
                "purchase_revenue": pa.float64(),
                "total_item_quantity": _LONG,
            }
        ),
        "event_params": pa.list_(pa.struct({"key": _TEXT, "value": _PARAM_VALUE_TYPE})),
    }
)
LOG_ARROW_SCHEMA = pa.schema(_EVENT_FIELDS | {"ingested_at": _TIME})
INCOMING_ARROW_SCHEMA = pa.schema(_EVENT_FIELDS | {"batch_at": _TIME})
SCHEMAS = {
    "export_events": EXPORT_ARROW_SCHEMA,
    "export_late": EXPORT_ARROW_SCHEMA,
    "streamed_events": LOG_ARROW_SCHEMA,
    "incoming_events": INCOMING_ARROW_SCHEMA,
    "event_lines": pa.schema({"line_id": _LONG, "file_name": _TEXT, "payload": _TEXT}),
    "campaign_costs": pa.schema(
        dict.fromkeys(["cost_date", "source", "medium", "campaign"], _TEXT)
        | {"cost": pa.float64()}
    ),
    "refund_events": pa.schema(
        {
            "refund_id": _LONG,
            "refunded_at": _TIME,
            "transaction_id": _TEXT,
            "refund_value": pa.float64(),
        }
    ),
}


def micros_to_datetime(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def param(key, value) -> dict:
    return {
        "key": key,
        "value": {"int_value" if isinstance(value, int) else "string_value": value},
    }


def event(
    name, at, user="ann", session=1, traffic=UNTAGGED, bundle=0, login=None, **fields
) -> dict:
    """Build an export row; ``fields`` override its columns."""
    params = dict(
        zip(("source", "medium", "campaign"), traffic),
        ga_session_id=session,
        login_id=login,
    )
    return {
        "event_date": micros_to_datetime(at).strftime("%Y%m%d"),
        "event_timestamp": at,
        "event_name": name,
        "user_pseudo_id": user,
        "event_bundle_sequence_id": bundle,
        "event_params": [
            param(key, value) for key, value in params.items() if value is not None
        ],
        **fields,
    }


def view(at, traffic, **fields) -> dict:
    return event("page_view", at, traffic=traffic, **fields)


def purchase(at, revenue=10.0, transaction=None, **fields) -> dict:
    order = {
        "transaction_id": transaction,
        "purchase_revenue": revenue,
        "total_item_quantity": 1,
    }
    return event("purchase", at, ecommerce=order, **fields)


def live(
    event_id,
    at,
    ingested_at,
    name="page_view",
    user="ann",
    session=1,
    traffic=UNTAGGED,
    value=None,
):
    """Build a row for the event log or an incoming batch."""
    values = (event_id, micros_to_datetime(at), user, session, name, *traffic, value)
    return dict(
        zip(_EVENT_FIELDS, values),
        ingested_at=micros_to_datetime(ingested_at),
        batch_at=micros_to_datetime(ingested_at),
    )


def campaign_cost(date, traffic, cost) -> dict:
    return dict(zip(SCHEMAS["campaign_costs"].names, (date, *traffic, cost)))


def refund(refund_id, at, transaction, value) -> dict:
    return dict(
        zip(
            SCHEMAS["refund_events"].names,
            (refund_id, micros_to_datetime(at), transaction, value),
        )
    )


def write_rows(path: Path, rows, schema: pa.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_dataset(data_dir: Path, **tables) -> Path:
    """Write a dataset to ``data_dir``, creating empty tables for any not provided."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return data_dir


def make_df(spark, rows, schema: pa.Schema = EXPORT_ARROW_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


_EDGE_CASE_USERS = ["shared"] * 6 + [
    None,
    "",
    "a",
    "A",
    "a::b",
    "Ａ",
    "\U0001f600",
    *"bcdefgh",
]
_EDGE_CASE_TRAFFIC = [
    *(PAID, ORGANIC, REFERRAL, DIRECT, DIRECT, EMAIL, UNTAGGED),
    ("(DIRECT)", "(None)", None),
    ("(direct)", "CPC", ""),
    ("(direct)", None, None),
    ("", None, None),
    (None, " cpc", "(unattributed)"),
    (None, None, "café"),
    (None, None, "café"),
    ("Pay.Shop.Example", "referral", "it's"),
    ("Ａ", "Social", None),
    ("\U0001f600", "organic", None),
]
_EDGE_CASE_EVENT_NAMES = [
    *["page_view"] * 6,
    *["purchase"] * 3,
    *("view_item", "add_to_cart", "begin_checkout", "Purchase", "page_view "),
]
_EDGE_CASE_AMOUNTS = [None, 0.0, -12.5, 0.01, 19.99, 19.99, 250.0, 1_000_000.25]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, duplicates, ties and lookback-boundary timestamps."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> int:
        time_offset = pick([0, 0, 0, 1, -1, 10 * MINUTE, 30 * MINUTE, HOUR, 12 * HOUR])
        return (
            NOON
            + pick([-35, -28, -15, -14, -7, -5, -1, 0, 2, 7, 9, 14]) * DAY
            + time_offset
        )

    def make_export_row() -> dict:
        timestamp = random_timestamp()
        row = event(
            pick(_EDGE_CASE_EVENT_NAMES),
            timestamp,
            user=pick(_EDGE_CASE_USERS),
            session=pick([1, 1, 1, 2, 3, -4, None, "5"]),
            traffic=pick(_EDGE_CASE_TRAFFIC),
            bundle=pick([None, -1, 0, 0, 2]),
            login=(
                pick(["", "k", "K", "l", "m", "n", "o"])
                if rng.random() < 0.015
                else None
            ),
            event_date=micros_to_datetime(
                timestamp + pick([0, 0, 0, -1, 3]) * DAY
            ).strftime("%Y%m%d"),
            user_first_touch_timestamp=(
                random_timestamp() if rng.random() < 0.04 else None
            ),
            traffic_source=pick(
                [
                    None,
                    dict(zip(("source", "medium", "name"), pick(_EDGE_CASE_TRAFFIC))),
                ]
            ),
        )
        if rng.random() < 0.9:
            row["ecommerce"] = {
                "transaction_id": pick(
                    [None, "", "(not set)", "t1", f"t{rng.randrange(60)}"]
                ),
                "purchase_revenue": pick(_EDGE_CASE_AMOUNTS),
                "total_item_quantity": pick([None, 1, 2]),
            }
        extra_params = [
            None,
            param(None, 1),
            {"key": "source"},
            param("medium", "cpc"),
            param("Medium", 3),
        ]
        params = row["event_params"] + rng.sample(extra_params, pick([0, 0, 0, 1, 2]))
        row["event_params"] = pick([rng.sample(params, len(params))] * 15 + [None, []])
        return row

    def make_live_row(num_ids: int, ingested_at: int) -> dict:
        return live(
            pick(
                [
                    "often",
                    "",
                    *[f"e{rng.randrange(num_ids)}"] * 12,
                    f"E{rng.randrange(9)} ",
                ]
            ),
            random_timestamp(),
            ingested_at,
            name=pick([*_EDGE_CASE_EVENT_NAMES, None]),
            user=pick(_EDGE_CASE_USERS),
            session=pick([1, 1, 2, None]),
            traffic=pick(_EDGE_CASE_TRAFFIC),
            value=pick(_EDGE_CASE_AMOUNTS),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_event_line(line_id: int) -> dict:
        fields = {
            k: v
            for k, v in make_live_row(50, random_timestamp()).items()
            if rng.random() < 0.95
        }
        payload = json.dumps(fields, default=datetime.isoformat)
        malformed = [
            None,
            " \t",
            "[]",
            payload[:-1],
            f"{payload} x",
            payload.replace("2024-0", "2024-2"),
        ]
        return {
            "line_id": line_id,
            "file_name": "load.jsonl",
            "payload": pick([payload] * 6 + malformed),
        }

    export_rows = add_duplicates([make_export_row() for _ in range(900)])
    batch_times = [NOON + days * DAY for days in (9, 20, 21)]
    return {
        "export_events": export_rows,
        "export_late": [make_export_row() for _ in range(20)]
        + rng.sample(export_rows, 5),
        "streamed_events": add_duplicates(
            [make_live_row(500, random_timestamp()) for _ in range(600)]
        ),
        "incoming_events": add_duplicates(
            [make_live_row(700, pick(batch_times)) for _ in range(200)]
        ),
        "event_lines": [make_event_line(line_id) for line_id in range(80)],
        "campaign_costs": add_duplicates(
            [
                campaign_cost(
                    row["event_date"],
                    pick(_EDGE_CASE_TRAFFIC),
                    pick(_EDGE_CASE_AMOUNTS),
                )
                for row in export_rows[:150]
            ]
        ),
        "refund_events": add_duplicates(
            [
                refund(
                    rng.randrange(30),
                    NOON + pick([0, 1]),
                    transaction,
                    pick(_EDGE_CASE_AMOUNTS),
                )
                for transaction in [
                    None,
                    "",
                    "(not set)",
                    "t1 ",
                    *(f"t{n}" for n in range(20)),
                ]
                * 3
            ]
        ),
    }
