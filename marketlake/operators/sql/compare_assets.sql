-- Each requested pair with the trend summary structs of both sides.
WITH t AS (
    SELECT asset_id, data_source_id,
           {'asset_id': asset_id, 'data_source_id': data_source_id,
            'period_start': period_start, 'period_end': period_end,
            'min_close': min_close, 'max_close': max_close, 'avg_close': avg_close,
            'pct_change': pct_change, 'direction': direction} AS s
    FROM ({{trend_summary}}) x
)
SELECT p.pair_id, p.data_source_id, a.s AS asset_a, b.s AS asset_b
FROM asset_pairs p
LEFT JOIN t a ON a.asset_id = p.asset_id_a AND a.data_source_id = p.data_source_id
LEFT JOIN t b ON b.asset_id = p.asset_id_b AND b.data_source_id = p.data_source_id
