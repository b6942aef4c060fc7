-- Summary figures after gap filling and before the sunshine fix.
SELECT station, measure,
       count(filled) AS n, avg(filled) AS mean, stddev(filled) AS std, min(filled) AS minimum,
       quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.5) AS q2, quantile_cont(filled, 0.75) AS q3,
       max(filled) AS maximum
FROM filled_export_cells
GROUP BY ALL
