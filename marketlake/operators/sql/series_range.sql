-- Live points of 2025-10-01 .. 2025-12-31 with their position in the window.
SELECT asset_id, data_source_id, ts, close, volume, ingested_at, pos FROM ({{live_series|window=AND ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-12-31 00:00:00+00'}}) s
