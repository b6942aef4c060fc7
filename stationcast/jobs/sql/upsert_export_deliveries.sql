-- The hourly table after all wide deliveries.
WITH versions AS (
    SELECT * FROM ingest_export
    UNION ALL BY NAME
    SELECT lines.*, received_at FROM read_wide_files AS lines JOIN delivered_files USING (file_id)
)
SELECT * EXCLUDE (file_id, line_no, received_at),
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bool_or(file_id IS NULL) OVER (PARTITION BY station, ts) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       file_id
FROM versions
QUALIFY row_number()
       OVER (PARTITION BY station, ts ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
