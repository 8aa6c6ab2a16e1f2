-- One touchpoint per run of same-channel page views.
-- uses: run_starts
SELECT
    user_pseudo_id || strftime(event_timestamp AT TIME ZONE 'UTC', '::%Y-%m-%d %H:%M:%S.%f::')
        || ifnull(event_bundle_sequence_id, 0) AS touchpoint_id,
    event_date, event_timestamp, user_pseudo_id, ga_session_id, event_bundle_sequence_id,
    source, medium, campaign, channel
FROM run_starts
