-- Box-plot figures per station and scaled column of the long series.
WITH train AS (
    SELECT * FROM standardize_readings UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (station, ts, split))))
    WHERE split = 'train'
), boxes AS (
    SELECT station, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS lo, q3 + 1.5 * (q3 - q1) + 1e-9 AS hi
    FROM train
    GROUP BY station, feature
)
SELECT station, feature, count(*) AS n, q1, q2, q3,
       least(min(v) FILTER (v >= lo), q1) AS whisker_low, greatest(max(v) FILTER (v <= hi), q3) AS whisker_high,
       count(*) FILTER (v < lo) AS low_outliers, count(*) FILTER (v > hi) AS high_outliers
FROM train JOIN boxes USING (station, feature)
GROUP BY station, feature, q1, q2, q3
