-- The scaled export features.
PIVOT scaled_export_cells
ON feature IN ('soil_temp', 'radiation', 'pressure', 'air_temp', 'snow', 'rain', 'humidity', 'sunshine',
               'wind_x', 'wind_y', 'day_sin', 'year_sin')
USING first(scaled) GROUP BY station, ts, split
