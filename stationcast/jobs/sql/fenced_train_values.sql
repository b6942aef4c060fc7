-- Each scaled training value with its quartiles and the side on which it is an outlier, if any.
WITH train AS (
    SELECT * FROM scaled_export_cells WHERE split = 'train' AND scaled IS NOT NULL
), boxes AS (
    SELECT station, feature, quantile_cont(scaled, 0.25) AS q1, quantile_cont(scaled, 0.5) AS q2,
           quantile_cont(scaled, 0.75) AS q3
    FROM train
    GROUP BY ALL
)
SELECT *, CASE WHEN scaled < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low' WHEN scaled > q3 + 1.5 * (q3 - q1)
       + 1e-9 THEN 'high' END AS side
FROM train JOIN boxes USING (station, feature)
