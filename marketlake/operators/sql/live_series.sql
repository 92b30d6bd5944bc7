-- Live points of every series in series order, with 0-based position and series size.
SELECT asset_id, data_source_id, ts, ingested_at, volume, close,
       row_number() OVER w - 1 AS pos,
       count(*) OVER (PARTITION BY asset_id, data_source_id) AS n
FROM (
    SELECT asset_id, data_source_id, ts, ingested_at, volume,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM price_points
    WHERE NOT is_deleted {{window}}
) live
WINDOW w AS (PARTITION BY asset_id, data_source_id
             ORDER BY ts, ingested_at, close NULLS FIRST, volume NULLS FIRST)
