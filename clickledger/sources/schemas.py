"""Explicit schemas for all external inputs.

Readers never infer a schema. Declaring only the fields in use also lets the Parquet reader prune
the many other nested fields in a full export.
"""

EXPORT_SCHEMA = """
    event_date STRING,
    event_timestamp BIGINT,
    event_name STRING,
    user_pseudo_id STRING,
    user_first_touch_timestamp BIGINT,
    event_bundle_sequence_id BIGINT,
    traffic_source STRUCT<source: STRING, medium: STRING, name: STRING>,
    ecommerce STRUCT<transaction_id: STRING, purchase_revenue: DOUBLE, total_item_quantity: BIGINT>,
    event_params ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT>>>
"""

# The fields of a live event as sent by the producer, mapped to their Spark types.
EVENT_FIELDS = {
    "event_id": "STRING",
    "event_timestamp": "TIMESTAMP",
    "user_pseudo_id": "STRING",
    "ga_session_id": "BIGINT",
    "event_name": "STRING",
    "source": "STRING",
    "medium": "STRING",
    "campaign": "STRING",
    "event_value": "DOUBLE",
}
LOG_FIELDS = {**EVENT_FIELDS, "ingested_at": "TIMESTAMP"}
INCOMING_FIELDS = {**EVENT_FIELDS, "batch_at": "TIMESTAMP"}

EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_FIELDS.items())
LOG_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LOG_FIELDS.items())
INCOMING_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in INCOMING_FIELDS.items()
)

NUMBERED_LINES_SCHEMA = "line_id BIGINT, file_name STRING, payload STRING"

COSTS_SCHEMA = (
    "cost_date STRING, source STRING, medium STRING, campaign STRING, cost DOUBLE"
)
REFUNDS_SCHEMA = "refund_id BIGINT, refunded_at TIMESTAMP, transaction_id STRING, refund_value DOUBLE"
