-- Changelog messages repeating an earlier message's key and value bytes, with the first such message.
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
       timezone('UTC', first_value("timestamp") OVER w) AS first_timestamp
FROM aggregate_messages WHERE "value" IS NOT NULL
WINDOW w AS (PARTITION BY "key", "value" ORDER BY "timestamp", "partition", "offset")
QUALIFY row_number() OVER w > 1
