-- The export's tensors, the inputs shown by their first and last row.
SELECT station, split, row_number() OVER w - 1 AS window_id, lead(ts, 120) OVER w AS anchor_ts, 120 AS x_rows,
       [soil_temp, radiation, pressure, air_temp, snow, rain, humidity, sunshine, wind_x, wind_y, day_sin,
        year_sin] AS x_first,
       lead(x_first, 119) OVER w AS x_last,
       list([pressure, rain, humidity, sunshine]) OVER (w ROWS BETWEEN 120 FOLLOWING AND 131 FOLLOWING) AS y
FROM standardize_export
WINDOW w AS (PARTITION BY station, split ORDER BY ts)
QUALIFY lead(ts, 132) OVER w IS NOT NULL
