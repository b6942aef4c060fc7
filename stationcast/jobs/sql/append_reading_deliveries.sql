-- The wide series over stored and delivered readings together.
WITH used AS (
    SELECT station, ts, measure, reading, file_id
    FROM (SELECT * FROM ingest_readings UNION ALL BY NAME SELECT * FROM read_long_files)
    JOIN reading_labels USING (param, unit)
    WHERE reading IS NOT NULL
), means AS (
    PIVOT used
    ON measure IN ('air_temp', 'pressure', 'humidity', 'rain_duration', 'radiation', 'wind_dir', 'wind_speed',
                   'wind_speed_v')
    USING avg(reading) GROUP BY station, ts
)
SELECT *
FROM means JOIN (SELECT station, ts, count(*) AS readings, count(file_id) AS new_readings FROM used
                 GROUP BY ALL) USING (station, ts)
