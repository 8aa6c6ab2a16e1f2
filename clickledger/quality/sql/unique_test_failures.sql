-- The ids behind failed uniqueness tests.
-- uses: tested_values
SELECT model, column_name, value AS repeated_value, count(*) AS occurrences
FROM tested_values
WHERE column_name IN ('purchase_event_id', 'touchpoint_id', 'event_id') AND value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
