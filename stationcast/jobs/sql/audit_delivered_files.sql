-- Status, line counts and period of every delivery.
WITH sizes AS (
    SELECT file_id, bool_and(header_fits) AS fits, count(*) - 1 AS lines FROM delivered_lines GROUP BY ALL
), valid AS (
    SELECT file_id, count(*) AS good, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT file_id, ts FROM read_wide_files UNION ALL SELECT file_id, ts FROM read_long_files)
    GROUP BY ALL
)
SELECT file_id, layout, CASE WHEN fits THEN 'read' WHEN NOT fits THEN 'bad_header' ELSE 'empty' END AS status,
       coalesce(lines, 0) AS data_lines, coalesce(good, 0) AS accepted, data_lines - accepted AS rejected, first_ts,
       last_ts
FROM delivered_files LEFT JOIN sizes USING (file_id) LEFT JOIN valid USING (file_id)
