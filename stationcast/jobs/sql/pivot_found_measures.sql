-- Each station and time with the means of whatever measures it has, and how many of the station's it lacks.
WITH cells AS (
    SELECT station, ts, param, unit, avg(reading) AS mean
    FROM ingest_readings
    WHERE reading IS NOT NULL AND unit IS NOT NULL
    GROUP BY ALL
), stations AS (
    SELECT station, count(DISTINCT (param, unit)) AS measures FROM cells GROUP BY ALL
)
SELECT station, ts, list(param || ' (' || unit || ')' ORDER BY param, unit) AS labels,
       list(mean ORDER BY param, unit) AS readings, (measures - count(*))::INTEGER AS missing
FROM cells JOIN stations USING (station)
GROUP BY station, ts, measures
