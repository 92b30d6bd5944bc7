-- Daily open/high/low/close bars per series over live points (UTC days).
SELECT asset_id, data_source_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       max(CASE WHEN day_pos = 0 THEN close END) AS open,
       max(close) AS high, min(close) AS low,
       max(CASE WHEN day_pos = day_n - 1 THEN close END) AS close,
       sum(volume) AS volume, count(*) AS n_points
FROM (
    SELECT *, row_number() OVER d - 1 AS day_pos, count(*) OVER (PARTITION BY asset_id, data_source_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS day_n
    FROM ({{live_series}}) s
    WINDOW d AS (PARTITION BY asset_id, data_source_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)
                 ORDER BY ts, ingested_at, close NULLS FIRST, volume NULLS FIRST)
) x
GROUP BY asset_id, data_source_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)
