-- Runs of missing values, told apart by the number of values before them.
WITH counted AS (
    SELECT *, count(raw) OVER (PARTITION BY station, measure ORDER BY ts) AS seen,
           count(raw) OVER (PARTITION BY station, measure) AS total
    FROM filled_export_cells
    WHERE measure <> 'snow'
)
SELECT station, measure, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       CASE WHEN total = 0 THEN 'whole' WHEN seen = 0 THEN 'leading' WHEN seen = total THEN 'trailing'
           ELSE 'inner' END AS kind,
       date_diff('hour', min(t0), max(t1)) AS bridged_hours
FROM counted
WHERE raw IS NULL
GROUP BY station, measure, seen, total
