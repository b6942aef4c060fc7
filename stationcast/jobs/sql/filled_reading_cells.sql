-- Each cell of the wide readings before (v) and after gap filling.
WITH neighbours AS (
    SELECT *, last_value(v IGNORE NULLS) OVER earlier AS v0, max(if(v IS NULL, NULL, ts)) OVER earlier AS t0,
           last_value(v IGNORE NULLS) OVER later AS v1, min(if(v IS NULL, NULL, ts)) OVER later AS t1
    FROM combine_yearly_series UNPIVOT INCLUDE NULLS (
        v FOR measure IN (air_temp, pressure, humidity, rain_duration, radiation, wind_dir, wind_speed, wind_speed_v)
    )
    WINDOW earlier AS (PARTITION BY station, measure ORDER BY ts),
           later AS (PARTITION BY station, measure ORDER BY ts DESC)
)
SELECT *, coalesce(v, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0) AS filled FROM neighbours
