-- Sample standard deviation of daily returns in percent over 30 calendar days.
WITH r AS (
    SELECT asset_id, data_source_id, day, (close - before) / nullif(before, 0) * 100 AS ret
    FROM (SELECT *, lag(close) OVER (PARTITION BY asset_id, data_source_id ORDER BY day) AS before
          FROM ({{day_closes}}) d) x
)
SELECT asset_id, data_source_id, day, count(ret) OVER w AS n_returns, round(stddev_samp(ret) OVER w, 4) AS volatility_pct
FROM r
WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY day
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
