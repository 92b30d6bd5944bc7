-- Visible assets at 2025-07-01: the valid version, tombstones hidden.
SELECT asset_id, version_no, symbol, instrument_class, description, region_of_origin,
       attributes, source_id, valid_from, valid_to, is_deleted
FROM ({{versions_at|at=TIMESTAMPTZ '2025-07-01 00:00:00+00'}}) v
WHERE NOT is_deleted
