-- The temperature model's test forecasts beside the truth.
SELECT station, window_id, step, min(ts) OVER (PARTITION BY station, window_id) AS anchor_ts, ts, prediction, actual,
       air_temp IS NOT NULL AS measured, prediction - actual AS residual
FROM saved_model_forecasts JOIN ingest_export USING (station, ts)
WHERE model_name = 'air_12h' AND split = 'test'
