-- The readings whose time has one of three formats, on wall-clock time.
WITH named AS (
    SELECT *, CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:?\d\d)?')
            THEN 'iso'
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d') THEN 'date'
        WHEN regexp_full_match(time_text, '\d\d\.\d\d\.\d{4} \d\d:\d\d(:\d\d)?') THEN 'day_first'
    END AS time_format
    FROM station_readings
), spelt AS (
    SELECT *, regexp_replace(time_text[1:10], '(..)\.(..)\.(....)', '\3-\2-\1') || ' '
              || coalesce(nullif(time_text[12:16], ''), '00:00')
              || if(time_text[17] = ':', time_text[17:19], ':00') AS clock
    FROM named
    WHERE time_format IS NOT NULL
), timed AS (
    SELECT *, try_strptime(clock, '%Y-%m-%d %H:%M:%S') AS ts FROM spelt WHERE clock NOT LIKE '0000%'
)
SELECT station, ts, year(ts)::INTEGER AS obs_year, param, nullif(unit, '') AS unit,
       if(isfinite(reading), reading, NULL) AS reading, time_format
FROM timed
WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') = clock AND station <> '' AND param <> ''
