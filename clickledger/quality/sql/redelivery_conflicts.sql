-- Live events with more than one value in some field.
WITH fields AS (
    SELECT
        event_id, ingested_at,
        unnest(json_keys(to_json(e))) AS field,
        unnest(to_json(e) -> '$.*') AS value,
        unnest(range(10)) AS place
    FROM streamed_events AS e
),
changed AS (
    SELECT
        event_id, field, place, count(*) AS copies,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM fields
    WHERE field != 'ingested_at'
    GROUP BY ALL
    HAVING count(DISTINCT ifnull(value, 'null')) > 1
)
SELECT * EXCLUDE (field, place), string_agg(field, ', ' ORDER BY place) AS changed_fields
FROM changed
GROUP BY ALL
