-- How every parameter key was sent on every date.
WITH all_keys AS (
    SELECT list_distinct(flatten(list([p.key FOR p IN event_params]))) FROM export_events
),
entries AS (
    SELECT event_date, param_key, [p.value FOR p IN event_params IF p.key = param_key] AS sent
    FROM (SELECT event_date, event_params, unnest((FROM all_keys)) AS param_key FROM export_events)
)
SELECT
    event_date, param_key,
    count(*) AS day_events,
    count(*) FILTER (len(sent) > 0) AS events_with_key,
    count(*) FILTER (len(sent) > 1) AS events_with_repeat,
    ifnull(sum(list_count([v.string_value FOR v IN sent])), 0)::BIGINT AS text_values,
    ifnull(sum(list_count([v.int_value FOR v IN sent])), 0)::BIGINT AS int_values
FROM entries
GROUP BY ALL
