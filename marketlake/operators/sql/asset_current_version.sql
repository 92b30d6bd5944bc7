-- The raw current read: open version with the highest version_no, tombstones included.
SELECT asset_id, version_no, symbol, instrument_class, description, region_of_origin,
       attributes, source_id, valid_from, valid_to, is_deleted
FROM ({{current_versions}}) c
