-- Raw records more than 10 minutes older than the newest record at a smaller offset of their partition.
SELECT "partition", "offset", ts AS "timestamp", max_prior_timestamp,
       (epoch_us(max_prior_timestamp) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM (SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts,
             max(timezone('UTC', "timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_timestamp
      FROM raw_messages)
WHERE (epoch_us(max_prior_timestamp) - epoch_us(ts)) > 600000000
