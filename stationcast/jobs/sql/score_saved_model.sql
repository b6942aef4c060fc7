-- The four-target model's scaled test forecasts.
SELECT station, window_id, step, target, ts, forecast AS prediction
FROM saved_model_forecasts
WHERE model_name = 'four_12h' AND split = 'test'
