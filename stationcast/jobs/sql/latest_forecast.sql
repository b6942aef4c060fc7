-- Soil and air temperature after each station's newest hour.
SELECT * EXCLUDE (model_name) FROM latest_saved_model_forecasts WHERE model_name = 'soil_air_12h'
