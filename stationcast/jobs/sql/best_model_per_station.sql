-- The 12-step temperature model with the least validation error per station.
WITH errors AS (
    SELECT station, model_name,
           count(DISTINCT window_id) FILTER (split = 'val') AS val_windows,
           avg(abs(forecast - scaled_actual)) FILTER (split = 'val') AS val_mae,
           count(DISTINCT window_id) FILTER (split = 'test') AS test_windows,
           avg(abs(forecast - scaled_actual)) FILTER (split = 'test') AS test_mae
    FROM saved_model_forecasts
    WHERE model_name IN (SELECT model_name FROM saved_models WHERE horizon = 12 AND targets = ['air_temp'])
    GROUP BY ALL
)
SELECT station, model_name, (count(*) OVER (PARTITION BY station))::INTEGER AS candidates, val_windows, val_mae,
       test_windows, test_mae
FROM errors
WHERE val_windows > 0
QUALIFY row_number() OVER (PARTITION BY station ORDER BY val_mae::DECIMAL(30, 12), model_name) = 1
