-- Raw windows of 24 rows and the temperature of the first.
SELECT station, split, row_number() OVER w - 1 AS window_id, ts AS label_ts,
       list([humidity, rain_duration, radiation, pressure, wind_x, wind_y])
           OVER (w ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS x,
       air_temp AS y
FROM split_holdout
WINDOW w AS (PARTITION BY station, split ORDER BY ts)
QUALIFY lead(ts, 24) OVER w IS NOT NULL
