-- Newest landed record of the city with the most landed rows (ties: larger window start, then count).
WITH l AS (
    SELECT timezone('UTC', "timestamp") AS "timestamp",
           CASE WHEN json_valid("value") AND json_type("value") = 'OBJECT' THEN "value" END AS o
    FROM landed_aggregates
), u AS (
    SELECT "timestamp",
           CASE WHEN json_type(o, '$.city') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.city') END AS city,
           CASE WHEN json_type(o, '$.window_start') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.window_start') END AS window_start,
           CASE WHEN json_type(o, '$.ratings_per_minute') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                THEN TRY_CAST(trim(json_extract_string(o, '$.ratings_per_minute')) AS BIGINT) END AS rpm
    FROM l
), target AS (
    SELECT city FROM u WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
)
SELECT city, window_start, rpm AS ratings_per_minute, "timestamp" FROM u
WHERE city = (SELECT city FROM target)
ORDER BY "timestamp" DESC, window_start DESC NULLS LAST, rpm DESC NULLS LAST LIMIT 1
