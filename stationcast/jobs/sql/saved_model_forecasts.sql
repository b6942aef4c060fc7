-- Every saved export model's scaled forecast for each validation and test window, step and target.
WITH outputs AS MATERIALIZED (
    SELECT row_number() OVER () AS output_id, model_name, features, history_rows, horizon, bias[o + 1] AS constant,
           weights[o + 1] AS line, (o // len(targets))::INTEGER AS step, targets[o % len(targets) + 1] AS feature
    FROM (SELECT *, unnest(range(len(bias))) AS o FROM saved_models WHERE network = 'export')
), row_weights AS (
    PIVOT (SELECT output_id, history_rows + horizon AS reach, i // len(features) AS h,
                  features[i % len(features) + 1] AS input, weight
           FROM (SELECT *, unnest(line) AS weight, unnest(range(len(line))) AS i FROM outputs))
    ON input IN ('soil_temp', 'radiation', 'pressure', 'air_temp', 'snow', 'rain', 'humidity', 'sunshine',
                 'wind_x', 'wind_y', 'day_sin', 'year_sin')
    USING first(weight)
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY station, split) AS series_id,
           row_number() OVER (PARTITION BY station, split ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY station, split) AS m
    FROM standardize_export
    WHERE split <> 'train'
), terms AS (
    SELECT output_id, series_id, pos - h AS window_id,
           if(w.soil_temp IS NULL, 0, w.soil_temp * r.soil_temp) + if(w.radiation IS NULL, 0, w.radiation * r.radiation)
           + if(w.pressure IS NULL, 0, w.pressure * r.pressure) + if(w.air_temp IS NULL, 0, w.air_temp * r.air_temp)
           + if(w.snow IS NULL, 0, w.snow * r.snow) + if(w.rain IS NULL, 0, w.rain * r.rain)
           + if(w.humidity IS NULL, 0, w.humidity * r.humidity) + if(w.sunshine IS NULL, 0, w.sunshine * r.sunshine)
           + if(w.wind_x IS NULL, 0, w.wind_x * r.wind_x) + if(w.wind_y IS NULL, 0, w.wind_y * r.wind_y)
           + if(w.day_sin IS NULL, 0, w.day_sin * r.day_sin)
               + if(w.year_sin IS NULL, 0, w.year_sin * r.year_sin) AS term
    FROM numbered AS r JOIN row_weights AS w ON pos - h BETWEEN 0 AND m - reach - 1
), steps AS (
    SELECT model_name, history_rows, station, split, window_id, step, feature, constant + total AS forecast
    FROM (SELECT * EXCLUDE (term), sum(term) AS total, count(term) AS known FROM terms GROUP BY ALL)
    JOIN outputs USING (output_id)
    JOIN (SELECT DISTINCT series_id, station, split FROM numbered) USING (series_id)
    WHERE known = history_rows
)
SELECT model_name, steps.station, steps.split, window_id, step, steps.feature AS target, forecast,
       truth.ts, truth.scaled AS scaled_actual, truth.physical AS actual,
       forecast * truth.std + truth.mean AS prediction,
       latest.physical AS naive
FROM steps
JOIN scaled_export_cells AS truth
  ON truth.station = steps.station AND truth.split = steps.split AND truth.feature = steps.feature
 AND truth.split_pos = window_id + history_rows + step
JOIN scaled_export_cells AS latest
  ON latest.station = steps.station AND latest.split = steps.split AND latest.feature = steps.feature
 AND latest.split_pos = window_id + history_rows - 1
