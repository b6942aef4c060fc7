-- The rejected export lines.
SELECT line_id, station, time_text, reason,
       if(reason = 'bad_number', ['soil_temp', 'radiation', 'pressure', 'air_temp', 'snow', 'rain', 'humidity',
                                  'sunshine', 'wind_speed', 'wind_dir'][bad], NULL) AS bad_column,
       if(reason = 'bad_number', cells[bad], NULL) AS bad_text
FROM checked_export_lines
WHERE reason IS NOT NULL
