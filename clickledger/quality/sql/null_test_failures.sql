-- The rows behind failed not-null tests.
-- uses: tested_values
SELECT model, column_name, event_timestamp, user_pseudo_id FROM tested_values WHERE value IS NULL
