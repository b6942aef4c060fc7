-- The traces of the four-target model.
SELECT * EXCLUDE (model_name) FROM saved_model_traces WHERE model_name = 'four_12h'
