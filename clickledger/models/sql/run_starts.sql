-- The tagged views that open a session or change its channel.
-- uses: tagged_views
SELECT *
FROM tagged_views
QUALIFY channel IS DISTINCT FROM
    lag(channel) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY place)
