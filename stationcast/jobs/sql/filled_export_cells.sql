-- Each export cell with the times of its nearest values, after gap filling and after the sunshine fix.
WITH neighbours AS (
    SELECT *, last_value(v IGNORE NULLS) OVER earlier AS v0, max(if(v IS NULL, NULL, ts)) OVER earlier AS t0,
           last_value(v IGNORE NULLS) OVER later AS v1, min(if(v IS NULL, NULL, ts)) OVER later AS t1
    FROM export_cells
    WINDOW earlier AS (PARTITION BY station, measure ORDER BY ts),
           later AS (PARTITION BY station, measure ORDER BY ts DESC)
)
SELECT *, coalesce(v, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0) AS filled,
       if(measure = 'sunshine' AND filled = 1.2, 1, filled) AS cleaned
FROM neighbours
