-- Every saved export model's forecast from each station's last rows.
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY station, feature ORDER BY ts DESC) AS age FROM scaled_export_cells
), histories AS (
    SELECT model_name, station, max(ts) AS last_ts, list(coalesce(scaled, 0) ORDER BY ts, place) AS x,
           count(scaled) AS known
    FROM (SELECT model_name, history_rows, unnest(features) AS feature, generate_subscripts(features, 1) AS place
          FROM saved_models WHERE network = 'export')
    JOIN aged USING (feature)
    WHERE age <= history_rows
    GROUP BY ALL
), outputs AS (
    SELECT *, unnest(range(len(bias))) AS o FROM histories JOIN saved_models USING (model_name)
    WHERE known = len(weights[1])
)
SELECT model_name, outputs.station, (o // len(targets))::INTEGER AS step, feature AS target, last_ts,
       last_ts + to_hours(step + 1) AS ts,
       (bias[o + 1] + list_dot_product(weights[o + 1], x)) * std + mean AS prediction
FROM outputs JOIN fit_scaler AS scales ON scales.station = outputs.station AND feature = targets[o % len(targets) + 1]
