-- Versions that started or ended at or after 2025-12-01.
SELECT * FROM asset_versions
WHERE valid_from >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
   OR (valid_to IS NOT NULL AND valid_to >= TIMESTAMPTZ '2025-12-01 00:00:00+00')
