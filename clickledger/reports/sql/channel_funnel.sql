-- Sessions per entry channel that reach each step of the funnel in order.
-- uses: session_facts
WITH events AS (
    SELECT
        (user_pseudo_id, ga_session_id) AS session, event_name AS name, event_timestamp AS time
    FROM staged_events
),
viewed AS (SELECT session, min(time) AS t1 FROM events WHERE name = 'view_item' GROUP BY ALL),
carted AS (
    SELECT session, min(time) AS t2 FROM events JOIN viewed USING (session)
    WHERE name = 'add_to_cart' AND time >= t1 GROUP BY ALL
),
checked_out AS (
    SELECT session, min(time) AS t3 FROM events JOIN carted USING (session)
    WHERE name = 'begin_checkout' AND time >= t2 GROUP BY ALL
),
purchased AS (
    SELECT session, min(time) AS t4 FROM events JOIN checked_out USING (session)
    WHERE name = 'purchase' AND time >= t3 GROUP BY ALL
)
SELECT
    entry_channel, count(*) AS sessions,
    count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out, count(t4) AS purchased,
    count(t4) / count(*) AS completion_share
FROM (SELECT (user_pseudo_id, ga_session_id) AS session, entry_channel FROM session_facts)
LEFT JOIN viewed USING (session)
LEFT JOIN carted USING (session)
LEFT JOIN checked_out USING (session)
LEFT JOIN purchased USING (session)
GROUP BY entry_channel
