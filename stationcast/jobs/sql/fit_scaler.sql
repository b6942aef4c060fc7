-- Each station's training statistics per feature.
SELECT station, feature, count(v) AS n, avg(v) AS mean, if(stddev(v) < 1e-9, 0, stddev(v)) AS std
FROM (SELECT *, if(split = 'train', physical, NULL) AS v FROM export_feature_cells)
GROUP BY ALL
