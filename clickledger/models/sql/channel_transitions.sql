-- The steps of all trails, from start to purchase or exit.
-- uses: trails
WITH walks AS (
    SELECT ['start'] || channels || [if(converted, 'purchase', 'exit')] AS states FROM trails
)
SELECT
    from_state, to_state, count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_state) AS probability
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM walks)
GROUP BY from_state, to_state
