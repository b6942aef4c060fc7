-- Each export feature cell with its station's statistics and its scaled value.
SELECT * EXCLUDE (n), (physical - mean) / nullif(std, 0) AS scaled,
       row_number() OVER (PARTITION BY station, split, feature ORDER BY ts) - 1 AS split_pos
FROM export_feature_cells JOIN fit_scaler USING (station, feature)
