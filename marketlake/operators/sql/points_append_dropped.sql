-- Incoming seqs the append does not add, with the reason.
WITH b AS (SELECT DISTINCT ON (seq) * FROM point_batches ORDER BY seq),
     r AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id, ts ORDER BY seq) AS rn
        FROM b
     )
SELECT seq, asset_id, data_source_id, ts,
       CASE WHEN asset_id IS NULL OR data_source_id IS NULL OR ts IS NULL THEN 'null_key'
            WHEN EXISTS (SELECT 1 FROM price_points p WHERE p.asset_id = r.asset_id
                         AND p.data_source_id = r.data_source_id AND p.ts = r.ts) THEN 'stored'
            ELSE 'repeat' END AS reason
FROM r
WHERE asset_id IS NULL OR data_source_id IS NULL OR ts IS NULL OR rn > 1
   OR EXISTS (SELECT 1 FROM price_points p WHERE p.asset_id = r.asset_id
              AND p.data_source_id = r.data_source_id AND p.ts = r.ts)
