-- The hourly series with each split repaired on its own.
WITH neighbours AS (
    SELECT *, last_value(v IGNORE NULLS) OVER earlier AS v0, max(if(v IS NULL, NULL, ts)) OVER earlier AS t0,
           last_value(v IGNORE NULLS) OVER later AS v1, min(if(v IS NULL, NULL, ts)) OVER later AS t1
    FROM export_cells JOIN split_chronological USING (station, ts)
    WINDOW earlier AS (PARTITION BY station, split, measure ORDER BY ts),
           later AS (PARTITION BY station, split, measure ORDER BY ts DESC)
), repaired AS (
    SELECT *, coalesce(v, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0) AS filled FROM neighbours
)
PIVOT repaired
ON measure IN ('soil_temp', 'radiation', 'pressure', 'air_temp', 'snow', 'rain', 'humidity', 'sunshine', 'wind_speed',
               'wind_dir')
USING first(if(measure = 'sunshine' AND filled = 1.2, 1, filled)) GROUP BY station, ts, split
