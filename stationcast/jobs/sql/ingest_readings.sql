-- The accepted readings on wall-clock time.
WITH timed AS (
    SELECT *, try_strptime(time_text[1:16], '%Y-%m-%dT%H:%M') AS ts
    FROM station_readings
    WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d[+-]\d{4}') AND time_text NOT LIKE '0000%'
)
SELECT station, ts, year(ts)::INTEGER AS obs_year, param, nullif(unit, '') AS unit,
       if(isfinite(reading), reading, NULL) AS reading
FROM timed
WHERE ts IS NOT NULL AND station <> '' AND param <> ''
