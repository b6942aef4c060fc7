-- The training values beyond the whiskers.
SELECT station, ts, feature, side, scaled, physical FROM fenced_train_values WHERE side IS NOT NULL
