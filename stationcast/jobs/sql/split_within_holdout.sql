-- The first nine tenths of each export station's hours, split 70/20/10 among themselves.
WITH kept AS (
    SELECT station, ts FROM ingest_export
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts)
            <= floor(count(*) OVER (PARTITION BY station) * 0.9::DOUBLE)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts) AS place, count(*) OVER (PARTITION BY station) AS n
    FROM kept
), labelled AS (
    SELECT *, CASE WHEN place <= floor(n * 0.7::DOUBLE) THEN 'train'
                   WHEN place <= floor(n * 0.9::DOUBLE) THEN 'val' ELSE 'test' END AS split
    FROM numbered
)
SELECT station, ts, split, row_number() OVER (PARTITION BY station, split ORDER BY ts) - 1 AS split_pos,
       count(*) OVER (PARTITION BY station, split) AS split_rows
FROM labelled
