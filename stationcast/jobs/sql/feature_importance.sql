-- Each saved export model's validation error per target, with all its features and without each one's contribution.
WITH outputs AS MATERIALIZED (
    SELECT row_number() OVER () AS output_id, model_name, features, history_rows, horizon, bias[o + 1] AS constant,
           weights[o + 1] AS line, o // len(targets) AS step, targets[o % len(targets) + 1] AS target
    FROM (SELECT *, unnest(range(len(bias))) AS o FROM saved_models WHERE network = 'export')
), lines AS MATERIALIZED (
    SELECT * EXCLUDE (line, features), features[f] AS feature, line[f:len(line):len(features)] AS line
    FROM (SELECT *, unnest(range(1, len(features) + 1)) AS f FROM outputs)
), series AS MATERIALIZED (
    SELECT station, feature, list(coalesce(scaled, 'nan') ORDER BY ts) AS cells
    FROM scaled_export_cells WHERE split = 'val' GROUP BY ALL
), contributions AS (
    SELECT output_id, model_name, target, feature, station, constant, history_rows + step AS ahead,
           unnest(range(len(cells) - history_rows - horizon)) AS window_id,
           unnest([list_dot_product(cells[w + 1:w + history_rows], line)
                   FOR w IN range(len(cells) - history_rows - horizon)]) AS contribution
    FROM lines JOIN series USING (feature)
), errors AS (
    SELECT model_name, target, c.feature, c.station, window_id, contribution,
           constant + sum(contribution) OVER (PARTITION BY output_id, c.station, window_id) - truth.scaled AS error
    FROM contributions AS c
    JOIN scaled_export_cells AS truth
      ON truth.station = c.station AND truth.split = 'val' AND truth.feature = target
     AND truth.split_pos = window_id + ahead
)
SELECT model_name, target, feature, count(DISTINCT (station, window_id)) FILTER (window_id IS NOT NULL) AS windows,
       avg(abs(error)) AS mae, avg(abs(error - contribution)) AS mae_without, mae_without - mae AS importance
FROM (SELECT DISTINCT model_name, target, feature FROM lines)
LEFT JOIN (SELECT * FROM errors WHERE NOT isnan(error)) USING (model_name, target, feature)
GROUP BY model_name, target, feature
