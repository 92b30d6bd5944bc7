-- The provider 'orbitfeed'.
SELECT data_source_id, name, source_type, base_url, registered_at FROM providers
WHERE data_source_id = 'orbitfeed'
