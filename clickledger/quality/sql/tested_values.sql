-- Every value that a not-null test covers, with its model, column, time and user.
-- uses: touchpoints, latest_streamed_events, purchase_attribution
WITH tested AS (
    SELECT
        'staged_events' AS model, event_timestamp, user_pseudo_id,
        to_json(struct_pack(event_date, event_timestamp, event_name, user_pseudo_id)) AS fields
    FROM staged_events
    UNION ALL
    SELECT
        'purchase_events', event_timestamp, user_pseudo_id,
        to_json(struct_pack(
            purchase_event_id, event_date, event_timestamp, user_pseudo_id, ga_session_id
        ))
    FROM purchase_events
    UNION ALL
    SELECT
        'touchpoints', event_timestamp, user_pseudo_id,
        to_json(struct_pack(
            touchpoint_id, event_date, event_timestamp, user_pseudo_id, ga_session_id, channel
        ))
    FROM touchpoints
    UNION ALL
    SELECT
        'latest_streamed_events', event_timestamp, user_pseudo_id,
        to_json(struct_pack(
            event_id, event_timestamp, user_pseudo_id, ga_session_id, event_name, ingested_at
        ))
    FROM latest_streamed_events
    UNION ALL
    SELECT
        'purchase_attribution', purchase_timestamp, user_pseudo_id,
        to_json(struct_pack(
            purchase_event_id, purchase_date, purchase_timestamp, user_pseudo_id,
            purchase_session_id, first_click_channel, last_click_channel
        ))
    FROM purchase_attribution
)
SELECT
    model, event_timestamp, user_pseudo_id,
    unnest(json_keys(fields)) AS column_name, unnest(fields ->> '$.*') AS value
FROM tested
