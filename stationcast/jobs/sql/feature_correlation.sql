-- Pairwise correlation of the export features per station.
WITH pairs AS (
    SELECT station, a.feature AS feature_a, b.feature AS feature_b,
           a.physical + 0 * b.physical AS x, b.physical + 0 * a.physical AS y
    FROM export_feature_cells AS a JOIN export_feature_cells AS b USING (station, ts)
)
SELECT station, feature_a, feature_b, count(x) AS n,
       if(least(stddev(x), stddev(y)) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
