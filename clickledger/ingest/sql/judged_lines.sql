-- Every JSON line, parsed if possible, with the reason for refusing it, if any.
WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS object FROM event_lines
),
typed AS (
    SELECT
        *,
        [ifnull(json_type(object, name), 'NULL')
            FOR name IN ['/event_id', '/event_timestamp', '/ingested_at']] AS required,
        [ifnull(json_type(object, name), 'NULL')
            FOR name IN ['/user_pseudo_id', '/event_name', '/source', '/medium', '/campaign']
        ] AS texts,
        [regexp_full_match(
                time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
            FOR time IN [object ->> 'event_timestamp', object ->> 'ingested_at']] AS times,
        ifnull(json_type(object, '/ga_session_id'), 'NULL') AS session_type,
        ifnull(json_type(object, '/event_value'), 'NULL') AS value_type
    FROM parsed
)
SELECT
    line_id, file_name, payload, object,
    CASE
        WHEN ifnull(trim(payload, E' \t'), '') = '' THEN 'blank'
        WHEN json_type(object) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN 'NULL' IN required THEN 'missing_field'
        WHEN NOT list_has_all(['VARCHAR', 'NULL'], required || texts)
            OR false IN times
            OR session_type NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR try_cast(object ->> 'ga_session_id' AS HUGEINT) > 9223372036854775807
            OR value_type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR NOT isfinite(try_cast(object ->> 'event_value' AS DOUBLE))
            THEN 'bad_value'
    END AS reason
FROM typed
