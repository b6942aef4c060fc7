-- The traces of the temperature model.
SELECT station, window_id, kind, row_offset, ts, physical AS air_temp FROM saved_model_traces
WHERE model_name = 'air_12h'
