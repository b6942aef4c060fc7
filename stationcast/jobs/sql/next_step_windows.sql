-- Raw windows of 24 rows and the next temperature; the last tenth of the train windows validates.
WITH windows AS (
    SELECT station, split, row_number() OVER w - 1 AS window_id, lead(ts, 24) OVER w AS label_ts,
           list([humidity, rain_duration, radiation, pressure, wind_x, wind_y])
               OVER (w ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS x,
           lead(air_temp, 24) OVER w AS y, (count(*) OVER (PARTITION BY station, split) - 24)::DOUBLE AS n
    FROM split_holdout
    WINDOW w AS (PARTITION BY station, split ORDER BY ts)
    QUALIFY label_ts IS NOT NULL
)
SELECT * EXCLUDE (n) REPLACE (if(split = 'train' AND window_id >= floor(n * 0.9), 'val', split) AS split) FROM windows
