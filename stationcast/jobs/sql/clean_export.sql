-- The repaired hourly series.
PIVOT filled_export_cells
ON measure IN ('soil_temp', 'radiation', 'pressure', 'air_temp', 'snow', 'rain', 'humidity', 'sunshine', 'wind_speed',
               'wind_dir')
USING first(cleaned) GROUP BY station, ts
