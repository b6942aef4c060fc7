-- The split export features with one row per cell.
SELECT station, ts, split, feature, physical
FROM export_features UNPIVOT INCLUDE NULLS (
    physical FOR feature IN (soil_temp, radiation, pressure, air_temp, snow, rain, humidity, sunshine, wind_x, wind_y,
                             day_sin, year_sin)
) JOIN split_chronological USING (station, ts)
