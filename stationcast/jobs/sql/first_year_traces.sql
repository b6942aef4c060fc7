-- The cleaned cells of each station's first 8,760 rows.
SELECT station, ts, pos, measure, cleaned AS reading
FROM filled_export_cells JOIN split_chronological USING (station, ts)
WHERE pos < 8760
