-- Pairwise correlation of all columns of the long series, per station.
WITH cells AS (
    SELECT * FROM (SELECT * REPLACE (month_no::DOUBLE AS month_no) FROM reading_features)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (station, ts))))
), pairs AS (
    SELECT station, a.feature AS feature_a, b.feature AS feature_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM cells AS a JOIN cells AS b USING (station, ts)
)
SELECT station, feature_a, feature_b, count(x) AS n,
       if(least(stddev(x), stddev(y)) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
