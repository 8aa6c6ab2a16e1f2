-- The counts of loading every batch and then replaying them all.
-- uses: admitted_events
WITH loads AS (
    SELECT
        batch_at, count(*) AS size,
        (SELECT count(*) FROM admitted_events WHERE ingested_at = batch_at) AS inserted
    FROM incoming_events
    GROUP BY batch_at
)
SELECT
    run_number,
    (row_number() OVER so_far)::INT AS batch_number,
    batch_at, inserted, size - inserted AS skipped,
    (sum(inserted) OVER so_far)::BIGINT AS total_inserted,
    (SELECT count(*) FROM streamed_events)
        + (sum(inserted) OVER (ORDER BY run_number, batch_at))::BIGINT AS log_rows
FROM (SELECT 1 AS run_number, * FROM loads UNION ALL SELECT 2, batch_at, size, 0 FROM loads)
WINDOW so_far AS (PARTITION BY run_number ORDER BY batch_at)
