-- Last message per key text in publication order; keys whose last value is NULL are absent.
WITH m AS (
    SELECT decode("key") AS "key", "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v,
           row_number() OVER (PARTITION BY decode("key") ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM aggregate_messages
), d AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m WHERE rn = 1 AND v IS NOT NULL
)
SELECT "key", json_extract_string(o, '$.city') AS city, json_extract_string(o, '$.window_start') AS window_start,
       json_extract_string(o, '$.window_end') AS window_end,
       CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS ratings_per_minute,
       "partition", "offset", ts AS updated_at
FROM d
