-- Touchpoints and the sessions they cover.
-- uses: touchpoints
SELECT
    count(*) AS total_rows,
    count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (user_pseudo_id IS NOT NULL)
        AS distinct_user_sessions,
    count(*) - count(ga_session_id) AS null_session_ids
FROM touchpoints
