-- Windows of 10 rows and the temperature just past the horizon.
SELECT station, split, row_number() OVER w - 1 AS window_id, lead(ts, 22) OVER w AS label_ts,
       list([air_temp, pressure, humidity, rain_duration]) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x,
       lead(air_temp, 22) OVER w AS y
FROM standardize_readings
WINDOW w AS (PARTITION BY station, split ORDER BY ts)
QUALIFY label_ts IS NOT NULL
