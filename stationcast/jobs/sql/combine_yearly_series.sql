-- Mean readings per station and time, in their usual units only.
PIVOT (SELECT station, ts, measure, reading FROM ingest_readings JOIN reading_labels USING (param, unit)
       WHERE reading IS NOT NULL)
ON measure IN ('air_temp', 'pressure', 'humidity', 'rain_duration', 'radiation', 'wind_dir', 'wind_speed',
               'wind_speed_v')
USING avg(reading)
