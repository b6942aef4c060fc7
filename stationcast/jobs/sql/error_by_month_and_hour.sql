-- Temperature errors against measured values by month and hour of day.
SELECT month(ts)::INTEGER AS month_no, hour(ts)::INTEGER AS hour_no, count(*) AS n, count(DISTINCT station) AS stations,
       avg(abs(residual)) AS mae, avg(residual ^ 2) AS mse, avg(residual) AS mean_error
FROM backtest_air_temperature
WHERE measured
GROUP BY ALL
