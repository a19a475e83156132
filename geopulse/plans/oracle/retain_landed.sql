-- Landed rows of days whose UTC midnight plus 30 days is after 2024-03-15 00:00 UTC.
SELECT "key", "value", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', synced_at) AS synced_at, CAST(timezone('UTC', "timestamp") AS DATE) AS date
FROM landed_aggregates
WHERE CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS TIMESTAMP) + INTERVAL 30 DAY > TIMESTAMP '2024-03-15 00:00:00'
