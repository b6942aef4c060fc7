-- The four-target model's scaled test errors per target and step, and its number of all-zero forecasts.
WITH errors AS (
    SELECT station, target, step, forecast - scaled_actual AS error,
           bool_and(forecast = 0) OVER (PARTITION BY station, window_id) AS all_zero
    FROM saved_model_forecasts
    WHERE model_name = 'four_12h' AND split = 'test'
)
SELECT target, step, count(*) AS n, count(DISTINCT station) AS stations,
       avg(abs(error)) AS mae, avg(error ^ 2) AS mse, avg(error) AS mean_error,
       count(*) FILTER (all_zero) AS zero_windows
FROM errors
GROUP BY ALL
