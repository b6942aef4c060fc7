-- History, truth and forecast of the test windows that the two trace jobs show.
WITH shown AS (
    SELECT * FROM saved_model_forecasts
    WHERE split = 'test' AND (model_name = 'air_12h' AND window_id <= 2
                              OR model_name = 'four_12h' AND window_id BETWEEN 100 AND 102)
)
SELECT model_name, station, window_id, target, unnest(['truth', 'forecast']) AS kind, step AS row_offset, ts,
       unnest([actual, prediction]) AS physical
FROM shown
UNION ALL
SELECT model_name, station, window_id, target, 'history', (split_pos - window_id - 120)::INTEGER, cells.ts, physical
FROM shown JOIN scaled_export_cells AS cells USING (station, split)
WHERE step = 0 AND feature = target AND split_pos BETWEEN window_id AND window_id + 119
