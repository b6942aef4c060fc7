-- The wide series with the number of readings behind each row.
SELECT *
FROM combine_yearly_series JOIN (
    SELECT station, ts, count(reading) AS readings FROM ingest_readings JOIN reading_labels USING (param, unit)
    GROUP BY ALL
) USING (station, ts)
