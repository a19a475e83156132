-- Daily landing delay over distinct whole rows; p50/p95: smallest lag with cumulative share at least 0.5/0.95.
WITH r AS (
    SELECT DISTINCT "key", "value", "partition", "offset", "timestamp", synced_at FROM landed_aggregates
), l AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, (epoch_us(synced_at) - epoch_us("timestamp")) / 1e6 AS lag FROM r
)
SELECT date, count(*) AS "rows", min(lag) AS min_lag, quantile_disc(lag, 0.5) AS p50_lag,
       quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM l GROUP BY date
