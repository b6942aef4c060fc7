-- The filled readings with the wind vector and calendar features.
WITH wide AS (
    PIVOT filled_reading_cells
    ON measure IN ('air_temp', 'pressure', 'humidity', 'rain_duration', 'radiation', 'wind_dir', 'wind_speed',
                   'wind_speed_v')
    USING first(filled) GROUP BY station, ts
)
SELECT *, wind_speed * cos(wind_dir * pi() / 180) AS wind_x, wind_speed * sin(wind_dir * pi() / 180) AS wind_y,
       epoch(ts - TIMESTAMP '2020-01-01') AS sec, month(ts)::INTEGER AS month_no,
       sin(2 * pi() * sec / 86400) AS day_sin, cos(2 * pi() * sec / 86400) AS day_cos,
       sin(2 * pi() * sec / (365.2425 * 86400)) AS year_sin, cos(2 * pi() * sec / (365.2425 * 86400)) AS year_cos
FROM wide
