-- Points ingested in [2025-12-01, 2026-01-01).
SELECT asset_id, data_source_id, ts, ingested_at, is_deleted, close, volume
FROM price_points
WHERE ingested_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
  AND ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
