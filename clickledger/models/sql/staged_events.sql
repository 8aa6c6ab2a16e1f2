-- The export, flattened, with the first value of four parameters.
SELECT
    event_date,
    make_timestamptz(event_timestamp) AS event_timestamp,
    event_name,
    user_pseudo_id,
    make_timestamptz(user_first_touch_timestamp) AS user_first_touch_timestamp,
    event_bundle_sequence_id,
    ifnull(e.traffic_source.source, '(unknown)') AS traffic_source,
    ifnull(e.traffic_source.medium, '(unknown)') AS traffic_medium,
    ifnull(e.traffic_source.name, '(unknown)') AS traffic_campaign,
    unnest(ecommerce),
    [p.value FOR p IN event_params IF p.key = 'ga_session_id'][1].int_value AS ga_session_id,
    [p.value FOR p IN event_params IF p.key = 'source'][1].string_value AS source,
    [p.value FOR p IN event_params IF p.key = 'medium'][1].string_value AS medium,
    [p.value FOR p IN event_params IF p.key = 'campaign'][1].string_value AS campaign
FROM export_events AS e
