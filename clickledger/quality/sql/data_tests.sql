-- The outcome of every declared test.
-- uses: null_test_failures, unique_test_failures
WITH models(model, columns) AS (
    VALUES
        ('staged_events', ['event_date', 'event_timestamp', 'event_name', 'user_pseudo_id']),
        ('purchase_events',
            ['purchase_event_id', 'event_date', 'event_timestamp', 'user_pseudo_id',
             'ga_session_id']),
        ('touchpoints',
            ['touchpoint_id', 'event_date', 'event_timestamp', 'user_pseudo_id', 'ga_session_id',
             'channel']),
        ('latest_streamed_events',
            ['event_id', 'event_timestamp', 'user_pseudo_id', 'ga_session_id', 'event_name',
             'ingested_at']),
        ('purchase_attribution',
            ['purchase_event_id', 'purchase_date', 'purchase_timestamp', 'user_pseudo_id',
             'purchase_session_id', 'first_click_channel', 'last_click_channel'])
),
declared AS (
    SELECT model, unnest(columns) AS column_name, 'not_null' AS test_name FROM models
    UNION ALL
    SELECT model, columns[1], 'unique' FROM models WHERE model != 'staged_events'
    UNION ALL
    SELECT 'touchpoints', 'channel', 'accepted_values'
),
failed AS (
    SELECT model, column_name, 'not_null' AS test_name FROM null_test_failures
    UNION ALL
    SELECT model, column_name, 'unique' FROM unique_test_failures
    UNION ALL
    SELECT 'touchpoints', 'channel', 'accepted_values'
    FROM touchpoints
    WHERE channel NOT IN ('paid_search', 'organic_search', 'referral', 'direct', 'other')
    GROUP BY channel
)
SELECT model, column_name, test_name, count(failed.model) AS failures, failures = 0 AS passed
FROM declared
LEFT JOIN failed USING (model, column_name, test_name)
GROUP BY model, column_name, test_name
