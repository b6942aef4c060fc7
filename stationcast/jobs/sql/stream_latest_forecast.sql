-- Air temperature after each station's newest hour.
SELECT * EXCLUDE (model_name, target) FROM latest_saved_model_forecasts WHERE model_name = 'air_12h'
