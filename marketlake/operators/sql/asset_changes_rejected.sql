-- Changes with an unknown op, or dated before the stored current version.
WITH c AS (SELECT DISTINCT ON (seq) * FROM asset_changes ORDER BY seq),
     cur AS (SELECT asset_id, valid_from FROM ({{current_versions}}) x)
SELECT c.seq, c.asset_id, c.effective_at,
       CASE WHEN c.op NOT IN ('upsert', 'delete') THEN 'bad_op' ELSE 'late' END AS reason
FROM c LEFT JOIN cur USING (asset_id)
WHERE c.op NOT IN ('upsert', 'delete') OR c.effective_at < cur.valid_from
