-- Wind filled by components, and its distance from wind filled by speed and direction.
WITH components AS (
    SELECT station, ts, unnest(['x', 'y']) AS axis,
           unnest([wind_speed * cos(wind_dir * pi() / 180), wind_speed * sin(wind_dir * pi() / 180)]) AS v
    FROM ingest_export
), neighbours AS (
    SELECT *, last_value(v IGNORE NULLS) OVER earlier AS v0, max(if(v IS NULL, NULL, ts)) OVER earlier AS t0,
           last_value(v IGNORE NULLS) OVER later AS v1, min(if(v IS NULL, NULL, ts)) OVER later AS t1
    FROM components
    WINDOW earlier AS (PARTITION BY station, axis ORDER BY ts), later AS (PARTITION BY station, axis ORDER BY ts DESC)
), vectors AS (
    SELECT station, ts, count(v) > 0 AS measured,
           list(coalesce(v, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0) ORDER BY axis) AS wind
    FROM neighbours
    GROUP BY ALL
)
SELECT station, ts, measured, wind[1] AS wind_x, wind[2] AS wind_y,
       sqrt((wind[1] - usual.wind_x) ^ 2 + (wind[2] - usual.wind_y) ^ 2) AS distance
FROM vectors JOIN export_features AS usual USING (station, ts)
