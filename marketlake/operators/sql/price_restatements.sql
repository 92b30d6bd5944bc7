-- Keys whose latest incoming close differs from the close that the first write keeps.
WITH sent AS (
    SELECT * FROM point_batches
    WHERE asset_id IS NOT NULL AND data_source_id IS NOT NULL AND ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, ts ORDER BY seq DESC) = 1
), held AS (
    SELECT asset_id, data_source_id, ts, ingested_at, is_deleted, close, volume FROM price_points
    UNION ALL
    SELECT asset_id, data_source_id, ts, ingested_at, is_deleted, close, volume FROM ({{points_append}}) a
), kept AS (
    SELECT *, bool_or(is_deleted) OVER (PARTITION BY asset_id, data_source_id, ts) AS any_deleted
    FROM held
    QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, ts
                               ORDER BY ingested_at, close NULLS FIRST, volume NULLS FIRST) = 1
)
SELECT k.asset_id, k.data_source_id, k.ts, k.close AS stored_close, s.close AS restated_close, s.seq, k.any_deleted AS is_deleted
FROM kept k JOIN sent s USING (asset_id, data_source_id, ts)
WHERE k.close IS DISTINCT FROM s.close
