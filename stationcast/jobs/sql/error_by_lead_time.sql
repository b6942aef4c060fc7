-- Physical test errors per model, target and step.
SELECT model_name, target, step, count(*) AS n, avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) ^ 2)) AS rmse,
       avg(prediction - actual) AS mean_error, avg(abs(naive - actual)) AS naive_mae
FROM saved_model_forecasts
WHERE split = 'test'
GROUP BY ALL
