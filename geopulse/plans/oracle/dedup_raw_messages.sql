-- Raw records without producer-retry copies (same partition, value bytes and time; lowest offset kept).
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode("value") AS "value"
FROM (SELECT *, CASE WHEN "value" IS NULL THEN 1
                     ELSE row_number() OVER (PARTITION BY "partition", "value", "timestamp" ORDER BY "offset") END AS rn
      FROM raw_messages)
WHERE rn = 1
