-- Every stored point, flagged where a retraction names its key.
SELECT asset_id, data_source_id, ts, ingested_at,
       is_deleted OR EXISTS (SELECT 1 FROM retractions r WHERE r.asset_id = p.asset_id
                             AND r.data_source_id = p.data_source_id AND r.ts = p.ts) AS is_deleted,
       close, volume
FROM price_points p
