-- Changelog messages whose count falls below an earlier count of the same city and window.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.window_end') AS window_end,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
)
SELECT "partition", "offset", ts AS "timestamp", city, window_start, rpm AS ratings_per_minute, prior_max FROM (
    SELECT *, max(rpm) OVER (PARTITION BY city, window_start ORDER BY ts, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM d WHERE city IS NOT NULL AND window_start IS NOT NULL AND rpm IS NOT NULL)
WHERE rpm < prior_max
