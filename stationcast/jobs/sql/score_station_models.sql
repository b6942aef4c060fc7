-- Each station's test forecasts by its own newest model.
WITH models AS (
    SELECT * FROM station_models
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY saved_at DESC, model_id DESC) = 1
), test AS (
    SELECT * FROM scaled_export_cells WHERE split = 'test'
), inputs AS (
    SELECT station, list(scaled ORDER BY ts, list_position(features, feature)) AS cells, max(split_pos) + 1 AS m
    FROM models JOIN test USING (station)
    WHERE list_contains(features, feature)
    GROUP BY ALL
), histories AS (
    SELECT *, cells[window_id * len(features) + 1:(window_id + history_rows) * len(features)] AS x
    FROM (SELECT *, unnest(range(m - history_rows - horizon)) AS window_id FROM inputs JOIN models USING (station))
), steps AS (
    SELECT station, window_id, model_id, (o // len(targets))::INTEGER AS step, targets[o % len(targets) + 1] AS feature,
           window_id + history_rows + step AS split_pos,
           bias[o + 1] + list_dot_product(weights[o + 1], [cell + 0 FOR cell IN x]) AS forecast
    FROM (SELECT *, unnest(range(len(bias))) AS o FROM histories WHERE list_count(x) = len(x))
)
SELECT station, window_id, step, feature AS target, model_id, ts, physical AS actual,
       forecast * std + mean AS prediction
FROM steps JOIN test USING (station, feature, split_pos)
