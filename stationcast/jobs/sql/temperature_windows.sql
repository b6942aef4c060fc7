-- Windows of 10 rows and the next 12 temperatures.
SELECT station, split, row_number() OVER w - 1 AS window_id, lead(ts, 10) OVER w AS anchor_ts,
       list([air_temp, pressure, humidity, rain_duration]) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS x,
       list(air_temp) OVER (w ROWS BETWEEN 10 FOLLOWING AND 21 FOLLOWING) AS y
FROM standardize_readings
WINDOW w AS (PARTITION BY station, split ORDER BY ts)
QUALIFY lead(ts, 22) OVER w IS NOT NULL
