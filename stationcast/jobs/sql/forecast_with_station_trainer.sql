-- Each station's test forecasts: the last value plus the median change of the train windows in the same class.
WITH series AS (
    SELECT station, split, split_pos, ts, scaled, physical, mean, std
    FROM scaled_export_cells WHERE feature = 'air_temp'
), steps AS MATERIALIZED (
    SELECT w.station, w.split, window_id, step, label.ts, label.physical AS actual, label.mean, label.std,
           latest.scaled AS latest, label.scaled - latest.scaled AS change,
           floor(4 * (earlier_label.scaled - earlier_latest.scaled) + 0.5) AS class
    FROM (SELECT *, unnest(range(12))::INTEGER AS step FROM window_index WHERE complete) AS w
    JOIN series AS label ON (label.station, label.split, label.split_pos) = (w.station, w.split, window_id + 120 + step)
    JOIN series AS latest ON (latest.station, latest.split, latest.split_pos) = (w.station, w.split, window_id + 119)
    JOIN series AS earlier_label
      ON (earlier_label.station, earlier_label.split, earlier_label.split_pos)
       = (w.station, w.split, window_id + 96 + step)
    JOIN series AS earlier_latest
      ON (earlier_latest.station, earlier_latest.split, earlier_latest.split_pos) = (w.station, w.split, window_id + 95)
), medians AS (
    SELECT station, step, class, median(change) AS typical FROM steps WHERE split = 'train' GROUP BY ALL
)
SELECT station, window_id, step, ts, actual, (latest + coalesce(typical, 0)) * std + mean AS prediction
FROM steps LEFT JOIN medians USING (station, step, class)
WHERE split = 'test' AND station IN (SELECT station FROM medians)
