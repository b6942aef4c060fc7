-- Each hour's position and split.
WITH numbered AS (
    SELECT station, ts, row_number() OVER (PARTITION BY station ORDER BY ts) - 1 AS pos,
           (count(*) OVER (PARTITION BY station))::DOUBLE AS n
    FROM ingest_export
)
SELECT station, ts, pos,
       CASE WHEN pos < floor(n * 0.7) THEN 'train' WHEN pos < floor(n * 0.9) THEN 'val' ELSE 'test' END AS split
FROM numbered
