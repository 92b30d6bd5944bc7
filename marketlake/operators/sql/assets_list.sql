-- Assets whose current version is live.
SELECT asset_id, version_no, symbol, instrument_class
FROM ({{current_versions}}) c
WHERE NOT is_deleted
