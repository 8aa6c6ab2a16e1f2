-- The users with at least one in 500 of all events that have a user.
SELECT user_pseudo_id, count(*) AS approx_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM export_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
QUALIFY approx_events * 500 >= total_events
