-- The split and scaled model columns of the long series.
WITH numbered AS (
    SELECT * EXCLUDE (wind_dir, wind_speed, wind_speed_v) REPLACE (month_no::DOUBLE AS month_no),
           row_number() OVER (PARTITION BY station ORDER BY ts) - 1 AS pos,
           (count(*) OVER (PARTITION BY station))::DOUBLE AS n
    FROM reading_features
), cells AS (
    SELECT *, CASE WHEN pos < floor(n * 0.7) THEN 'train' WHEN pos < floor(n * 0.9) THEN 'val' ELSE 'test' END AS split,
           if(split = 'train', v, NULL) AS seen
    FROM numbered UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (station, ts, pos, n))))
), stats AS (
    SELECT station, feature, avg(seen) AS mean, stddev(seen) AS std FROM cells GROUP BY ALL
)
PIVOT (SELECT * FROM cells JOIN stats USING (station, feature))
ON feature IN ('air_temp', 'pressure', 'humidity', 'rain_duration', 'radiation', 'wind_x', 'wind_y',
               'sec', 'month_no', 'day_sin', 'day_cos', 'year_sin', 'year_cos')
USING first(if(std >= 1e-9, (v - mean) / std, NULL)) GROUP BY station, ts, split
