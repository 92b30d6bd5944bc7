-- Assets whose current version is a tombstone.
SELECT asset_id, version_no, valid_from AS deleted_at, symbol, instrument_class, source_id
FROM ({{current_versions}}) c
WHERE is_deleted
