-- Rows, usable features and windows per station and split.
WITH expected AS (
    SELECT station, unnest(['train', 'val', 'test']) AS split FROM (SELECT DISTINCT station FROM ingest_export)
), sizes AS (
    SELECT station, split, count(DISTINCT ts) AS hours, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT feature) FILTER (scaled IS NOT NULL) AS usable
    FROM scaled_export_cells
    GROUP BY ALL
), whole AS (
    SELECT station, split, count(*) AS n FROM window_index WHERE complete GROUP BY ALL
)
SELECT station, split, coalesce(hours, 0) AS n_rows, first_ts, last_ts, coalesce(usable, 0)::INTEGER AS usable_features,
       greatest(n_rows - 132, 0) AS windows, coalesce(n, 0) AS complete_windows
FROM expected LEFT JOIN sizes USING (station, split) LEFT JOIN whole USING (station, split)
