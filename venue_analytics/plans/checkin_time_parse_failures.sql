-- Per business with unreadable check-in pieces: bad pieces and all pieces.
WITH events AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS d
    FROM checkin
    WHERE date IS NOT NULL
)
SELECT business_id, CAST(count(*) FILTER (WHERE NOT coalesce((regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)) AS BIGINT) AS bad,
       CAST(count(*) AS BIGINT) AS total
FROM events
GROUP BY business_id
HAVING count(*) FILTER (WHERE NOT coalesce((regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)) > 0
