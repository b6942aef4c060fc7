-- The backtest's errors against measured values per station and step.
SELECT station, step, count(*) AS n, avg(abs(residual)) AS mae, avg(residual ^ 2) AS mse
FROM backtest_air_temperature
WHERE measured
GROUP BY ALL
