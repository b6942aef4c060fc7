-- Count, mean, deviation and range per station and measure.
SELECT station, param, unit, count(*) AS n, avg(reading) AS mean, stddev(reading) AS std, min(reading) AS minimum,
       max(reading) AS maximum
FROM ingest_readings
WHERE reading IS NOT NULL AND unit IS NOT NULL
GROUP BY ALL
