-- The accepted line with the highest number for each station and hour.
SELECT station, ts, line_id,
       numbers[1] AS soil_temp, numbers[2] AS radiation, numbers[3] AS pressure, numbers[4] AS air_temp,
       numbers[5] AS snow, numbers[6] AS rain, numbers[7] AS humidity, numbers[8] AS sunshine,
       numbers[9] AS wind_speed, numbers[10] AS wind_dir
FROM checked_export_lines
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY station, ts)
