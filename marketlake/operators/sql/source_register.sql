-- Stored providers plus each new requested id, from its smallest seq, registered at 2026-03-01.
SELECT data_source_id, name, source_type, base_url, registered_at FROM providers
UNION ALL
SELECT data_source_id, arg_min(name, seq), arg_min(source_type, seq), arg_min(base_url, seq),
       TIMESTAMPTZ '2026-03-01 00:00:00+00'
FROM provider_requests r
WHERE data_source_id NOT IN (SELECT data_source_id FROM providers)
GROUP BY data_source_id
