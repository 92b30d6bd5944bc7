-- Ingestion lag per provider and UTC day of ingestion; late means more than a day.
SELECT data_source_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day,
       count(*) AS n_points,
       min((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS min_lag_seconds,
       avg((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS avg_lag_seconds,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS max_lag_seconds,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0 > 86400) AS late_points
FROM price_points
GROUP BY data_source_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)
