-- Every probe with the visible version at its time (current when as_of is null).
WITH cand AS (
    SELECT p.probe_id, v.*
    FROM asof_probes p JOIN asset_versions v ON v.asset_id = p.asset_id
    WHERE (p.as_of IS NULL AND v.valid_to IS NULL)
       OR (p.as_of IS NOT NULL AND v.valid_from <= p.as_of AND (v.valid_to IS NULL OR v.valid_to > p.as_of))
), pick AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY version_no DESC) AS rn FROM cand) x
    WHERE rn = 1 AND NOT is_deleted
)
SELECT p.probe_id, p.asset_id, p.as_of, k.version_no, k.symbol, k.instrument_class,
       k.description, k.region_of_origin, k.source_id
FROM asof_probes p LEFT JOIN pick k USING (probe_id)
