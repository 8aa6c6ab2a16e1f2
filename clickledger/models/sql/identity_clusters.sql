-- Every user with the least user that shared sign-ins lead to.
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT
        user_pseudo_id,
        nullif([p.value FOR p IN event_params IF p.key = 'login_id'][1].string_value, '') AS login
    FROM export_events
    WHERE user_pseudo_id IS NOT NULL
),
reached AS (
    SELECT user_pseudo_id, user_pseudo_id AS other FROM sign_ins
    UNION
    SELECT reached.user_pseudo_id, b.user_pseudo_id
    FROM reached
    JOIN sign_ins AS a ON a.user_pseudo_id = reached.other
    JOIN sign_ins AS b ON b.login = a.login
)
SELECT user_pseudo_id, min(other) AS person_id, count(*) AS browsers
FROM reached
GROUP BY ALL
