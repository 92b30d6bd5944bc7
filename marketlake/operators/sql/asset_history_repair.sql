-- Versions in order of time, repeated tombstones left out, each ending where the next begins.
WITH k AS (
    SELECT * FROM (
        SELECT *, lag(is_deleted) OVER (PARTITION BY asset_id ORDER BY valid_from, version_no) AS was_deleted
        FROM asset_versions) x
    WHERE NOT (is_deleted AND coalesce(was_deleted, false))
)
SELECT asset_id, row_number() OVER w AS version_no, symbol, instrument_class, description, region_of_origin,
       attributes, source_id, valid_from, lead(valid_from) OVER w AS valid_to, is_deleted
FROM k WINDOW w AS (PARTITION BY asset_id ORDER BY valid_from, version_no)
