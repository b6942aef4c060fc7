-- The temperature windows with every second row.
SELECT * REPLACE (x[1:10:2] AS x, y[1:12:2] AS y) FROM temperature_windows
