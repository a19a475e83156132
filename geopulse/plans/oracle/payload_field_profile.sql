-- Fields of all raw messages that are JSON objects, by the type of their value.
WITH o AS (
    SELECT row_number() OVER () AS id, timezone('UTC', "timestamp") AS ts, decode("value") AS v
    FROM raw_messages WHERE json_valid(decode("value")) AND json_type(decode("value")) = 'OBJECT'
), f AS (
    SELECT o.id AS message, ts, e."key" AS field, e."type" AS kind
    FROM o, json_each(o.v) AS e
)
SELECT field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(DISTINCT message) AS messages, count(DISTINCT message) / (SELECT count(*) FROM o) AS share,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM f GROUP BY 1, 2
