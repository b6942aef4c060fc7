-- What each station reported in each year.
SELECT station, obs_year, param, unit, param || ' (' || unit || ')' AS label,
       count(*) AS n_rows, count(*) - count(reading) AS missing,
       count(DISTINCT ts) FILTER (reading IS NOT NULL) AS n_times,
       min(ts) FILTER (reading IS NOT NULL) AS first_ts, max(ts) FILTER (reading IS NOT NULL) AS last_ts
FROM ingest_readings
WHERE unit IS NOT NULL
GROUP BY ALL
