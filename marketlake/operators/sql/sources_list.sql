-- Every registered provider.
SELECT data_source_id, name, source_type, base_url, registered_at FROM providers
