-- Rows of the long series on a grid of wind direction and speed.
WITH points AS (
    SELECT station, wind_dir AS x, wind_speed AS y FROM reading_features WHERE x IS NOT NULL AND y IS NOT NULL
), bounds AS (
    SELECT station, if(max(x) - min(x) < 1e-9, 0.5, 0) AS x_pad, if(max(y) - min(y) < 1e-9, 0.5, 0) AS y_pad,
           min(x) - x_pad AS x_lo, max(x) + x_pad AS x_hi, min(y) - y_pad AS y_lo, max(y) + y_pad AS y_hi
    FROM points
    GROUP BY station
), cells AS (
    SELECT station, least(floor(50 * (x - x_lo) / (x_hi - x_lo) + 1e-9), 49)::INTEGER AS x_bin,
           least(floor(50 * (y - y_lo) / (y_hi - y_lo) + 1e-9), 49)::INTEGER AS y_bin,
           x_lo + x_bin * (x_hi - x_lo) / 50 AS x_from, y_lo + y_bin * (y_hi - y_lo) / 50 AS y_from
    FROM points JOIN bounds USING (station)
)
SELECT *, count(*) AS n FROM cells GROUP BY ALL
