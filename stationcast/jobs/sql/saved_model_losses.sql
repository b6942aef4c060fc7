-- Each saved export model's scaled errors per split.
WITH per_window AS (
    SELECT model_name, split, station, window_id, bool_and(forecast = 0) AS zero,
           avg(abs(forecast - scaled_actual)) AS absolute, avg((forecast - scaled_actual) ^ 2) AS square
    FROM saved_model_forecasts
    GROUP BY ALL
)
SELECT model_name, split, count(window_id) AS windows, count(*) FILTER (zero) AS zero_windows, avg(absolute) AS mae,
       avg(square) AS mse
FROM (SELECT model_name, unnest(['val', 'test']) AS split FROM saved_models WHERE network = 'export')
LEFT JOIN per_window USING (model_name, split)
GROUP BY ALL
