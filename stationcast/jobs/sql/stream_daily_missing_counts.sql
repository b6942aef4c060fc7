-- Rows, missing values and hours covered per station, day and parameter.
SELECT station, ts::DATE AS obs_date, param, count(*) AS n_rows, count(*) - count(reading) AS missing,
       (count(DISTINCT hour(ts)) FILTER (reading IS NOT NULL))::INTEGER AS hours_covered
FROM ingest_readings
GROUP BY ALL
