-- Each version as a JSON object with all eleven fields, nulls kept, six-digit UTC times.
SELECT asset_id, version_no,
       json_object('asset_id', asset_id, 'version_no', version_no, 'symbol', symbol,
                   'instrument_class', instrument_class, 'description', description,
                   'region_of_origin', region_of_origin, 'attributes', attributes::JSON,
                   'source_id', source_id,
                   'valid_from', strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                   'valid_to', strftime(valid_to AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                   'is_deleted', is_deleted)::VARCHAR AS json_text
FROM asset_versions
