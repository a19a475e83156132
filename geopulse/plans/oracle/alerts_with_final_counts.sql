-- Each alert's count next to the largest count of its window (replays included).
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
), a AS (
    SELECT city, window_start, rpm FROM (
        SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY ts, rpm, "partition", "offset") AS rn
        FROM d WHERE rpm > 20 AND city IS NOT NULL AND city <> 'Unknown') WHERE rn = 1
), f AS (
    SELECT city, window_start, max(rpm) AS final_count FROM d
    WHERE city IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL
)
SELECT a.city, a.window_start, a.rpm AS alert_count, f.final_count, f.final_count - a.rpm AS difference
FROM a LEFT JOIN f USING (city, window_start)
