-- The unfilled pivot with the wind vector, split 90/10.
SELECT station, ts, row_number() OVER (PARTITION BY station ORDER BY ts) - 1 AS pos,
       if(pos < floor((count(*) OVER (PARTITION BY station))::DOUBLE * 0.9), 'train', 'test') AS split,
       air_temp, humidity, rain_duration, radiation, pressure,
       wind_speed * cos(wind_dir * pi() / 180) AS wind_x, wind_speed * sin(wind_dir * pi() / 180) AS wind_y
FROM pivot_by_parameter
