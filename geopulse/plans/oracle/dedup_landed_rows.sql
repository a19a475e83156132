-- One landed row per (partition, offset): earliest synced_at, then smaller value text (NULL last), key, time.
SELECT "key", "value", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', synced_at) AS synced_at
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY synced_at, "value" NULLS LAST, "key", "timestamp") AS rn
      FROM landed_aggregates)
WHERE rn = 1
