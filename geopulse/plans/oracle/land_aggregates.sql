-- Every changelog message landed once: key and value as text, date of the record time.
SELECT decode("key") AS "key", decode("value") AS "value", "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS date
FROM aggregate_messages
