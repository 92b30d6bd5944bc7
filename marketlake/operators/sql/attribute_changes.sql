-- Attribute keys whose value differs between consecutive live versions of an asset.
WITH live AS (
    SELECT asset_id, version_no, valid_from, coalesce(attributes, MAP {}::MAP(VARCHAR, VARCHAR)) AS attrs,
           lag(coalesce(attributes, MAP {}::MAP(VARCHAR, VARCHAR))) OVER (PARTITION BY asset_id ORDER BY version_no) AS prev,
           lag(version_no) OVER (PARTITION BY asset_id ORDER BY version_no) AS prev_no
    FROM asset_versions
    WHERE NOT is_deleted
), k AS (
    SELECT asset_id, version_no, valid_from, attrs, prev,
           unnest(list_distinct(list_concat(map_keys(prev), map_keys(attrs)))) AS attr_key
    FROM live WHERE prev_no IS NOT NULL
), v AS (
    SELECT *, list_contains(map_keys(prev), attr_key) AS in_old, list_contains(map_keys(attrs), attr_key) AS in_new
    FROM k
)
SELECT asset_id, attr_key, version_no, valid_from AS changed_at,
       CASE WHEN in_old THEN prev[attr_key] END AS old_value,
       CASE WHEN in_new THEN attrs[attr_key] END AS new_value
FROM v
WHERE in_old <> in_new
   OR (CASE WHEN in_old THEN prev[attr_key] END) IS DISTINCT FROM (CASE WHEN in_new THEN attrs[attr_key] END)
