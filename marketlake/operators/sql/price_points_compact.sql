-- One row per key: earliest ingestion (then smallest close, nulls first); retracted if any row is.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, data_source_id, ts
                                 ORDER BY ingested_at, close NULLS FIRST, volume NULLS FIRST) AS rn,
              bool_or(is_deleted) OVER (PARTITION BY asset_id, data_source_id, ts) AS any_deleted
    FROM price_points
)
SELECT asset_id, data_source_id, ts, ingested_at, any_deleted AS is_deleted, close, volume
FROM r WHERE rn = 1
