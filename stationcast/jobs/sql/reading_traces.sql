-- The unfilled long series with one row per cell.
SELECT station, ts, measure, v AS reading FROM filled_reading_cells
