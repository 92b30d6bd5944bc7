-- One row per attribute entry of every live version.
WITH e AS (
    SELECT asset_id, version_no, valid_from, valid_to,
           unnest(map_keys(attributes)) AS attr_key,
           unnest(map_values(attributes)) AS attr_value
    FROM asset_versions
    WHERE NOT is_deleted AND attributes IS NOT NULL
)
SELECT *, CASE WHEN regexp_full_match(attr_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(attr_value AS DOUBLE) END AS attr_number
FROM e
