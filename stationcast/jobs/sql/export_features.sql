-- The twelve features of the export.
SELECT * EXCLUDE (wind_speed, wind_dir),
       wind_speed * cos(wind_dir * pi() / 180) AS wind_x, wind_speed * sin(wind_dir * pi() / 180) AS wind_y,
       sin(2 * pi() * epoch(ts - TIMESTAMP '2021-01-01') / 86400) AS day_sin,
       sin(2 * pi() * epoch(ts - TIMESTAMP '2021-01-01') / (365.2425 * 86400)) AS year_sin
FROM clean_export
