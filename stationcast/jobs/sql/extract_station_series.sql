-- The main station's numbered series.
SELECT row_number() OVER (ORDER BY ts) - 1 AS pos, * EXCLUDE (station)
FROM combine_yearly_series
WHERE station = 'Orv_Sternwarte'
