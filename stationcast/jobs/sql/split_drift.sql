-- The later splits' scaled values against the training range.
WITH train AS (
    SELECT station, feature, min(scaled) AS lo, max(scaled) AS hi FROM scaled_export_cells WHERE split = 'train'
    GROUP BY ALL
)
SELECT station, split, feature, count(*) AS n, avg(scaled) AS mean, stddev(scaled) AS std,
       count(*) FILTER (scaled < lo - 1e-6 OR scaled > hi + 1e-6) AS beyond_train
FROM scaled_export_cells JOIN train USING (station, feature)
WHERE split <> 'train' AND scaled IS NOT NULL
GROUP BY ALL
