-- Per raw topic partition: records, offsets, gaps, times, retry copies, late records and NULL values.
WITH late AS (
    SELECT "partition", count(*) AS late_records FROM (
        SELECT "partition", epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp") AS late_us
        FROM raw_messages) WHERE late_us > 600000000 GROUP BY ALL
), copies AS (
    SELECT "partition", sum(n - 1) AS retry_copies FROM (
        SELECT "partition", count(*) AS n FROM raw_messages WHERE "value" IS NOT NULL
        GROUP BY "partition", "value", "timestamp") GROUP BY ALL
)
SELECT b."partition", records, min_offset, max_offset, max_offset - min_offset + 1 - records AS missing_offsets,
       min_timestamp, max_timestamp, CAST(coalesce(retry_copies, 0) AS BIGINT) AS retry_copies,
       CAST(coalesce(late_records, 0) AS BIGINT) AS late_records, null_values
FROM (SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
             timezone('UTC', min("timestamp")) AS min_timestamp, timezone('UTC', max("timestamp")) AS max_timestamp,
             count(*) FILTER (WHERE "value" IS NULL) AS null_values
      FROM raw_messages GROUP BY ALL) b
LEFT JOIN copies USING ("partition") LEFT JOIN late USING ("partition")
