-- The export's windows of 120 + 12 rows.
SELECT station, split, row_number() OVER w - 1 AS window_id, ts AS first_ts,
       lead(ts, 120) OVER w AS anchor_ts, lead(ts, 131) OVER w AS last_ts,
       date_diff('hour', ts, last_ts) - 131 AS absent_hours,
       count(soil_temp + radiation + pressure + air_temp + snow + rain + humidity + sunshine + wind_x + wind_y
             + day_sin + year_sin)
           OVER (w ROWS BETWEEN CURRENT ROW AND 131 FOLLOWING) = 132 AS complete
FROM standardize_export
WINDOW w AS (PARTITION BY station, split ORDER BY ts)
QUALIFY lead(ts, 132) OVER w IS NOT NULL
