-- Incoming points whose key is new, first seq per key, stamped at 2026-03-01.
WITH b AS (SELECT DISTINCT ON (seq) * FROM point_batches ORDER BY seq),
     firsts AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id, ts ORDER BY seq) AS rn
        FROM b
        WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND ts IS NOT NULL
     )
SELECT asset_id, data_source_id, ts, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingested_at,
       false AS is_deleted, close, volume, market_cap, seq
FROM firsts f
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM price_points p
                  WHERE p.asset_id = f.asset_id AND p.data_source_id = f.data_source_id AND p.ts = f.ts)
