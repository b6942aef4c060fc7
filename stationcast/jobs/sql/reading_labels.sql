-- The parameter and unit behind each measure of the long readings.
SELECT * FROM (VALUES
    ('air_temp', 'T', '°C'), ('pressure', 'p', 'hPa'), ('humidity', 'Hr', '%Hr'), ('rain_duration', 'RainDur', 'min'),
    ('radiation', 'StrGlo', 'W/m2'), ('wind_dir', 'WD', '°'), ('wind_speed', 'WVs', 'm/s'),
    ('wind_speed_v', 'WVv', 'm/s')
) AS known(measure, param, unit)
