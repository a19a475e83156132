-- Alerts per city and UTC day of the alert, with the largest alerting count.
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
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY ts, rpm, "partition", "offset") AS rn
        FROM d WHERE rpm > 20 AND city IS NOT NULL AND city <> 'Unknown') WHERE rn = 1
)
SELECT city, CAST(ts AS DATE) AS date, count(*) AS alerts, max(rpm) AS max_alert_count FROM a GROUP BY ALL
