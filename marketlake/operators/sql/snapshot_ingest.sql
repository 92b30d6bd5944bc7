-- One upsert per (asset, fetch time): the valid entry last by seq, then position.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, fetched_at ORDER BY seq DESC, pos DESC) AS rn
    FROM ({{snapshot_entries}}) e
    WHERE reason IS NULL
)
SELECT seq, 'upsert' AS op, asset_id, fetched_at AS effective_at, upper(symbol) AS symbol,
       'crypto' AS instrument_class, name AS description, 'Global' AS region_of_origin,
       MAP {'marketCap': market_cap::VARCHAR, 'circulatingSupply': circulating_supply::VARCHAR,
            'currentPrice': current_price::VARCHAR} AS attributes,
       data_source_id AS source_id
FROM v WHERE rn = 1
