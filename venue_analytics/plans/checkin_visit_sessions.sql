-- Visits: distinct check-in times per business split by gaps of more than an hour.
WITH events AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS d
    FROM checkin
    WHERE date IS NOT NULL
), times AS (
    SELECT DISTINCT business_id, strptime(d, '%Y-%m-%d %H:%M:%S') AS ts
    FROM events WHERE coalesce((regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
), flagged AS (
    SELECT business_id, ts,
           CASE WHEN lag(ts) OVER (PARTITION BY business_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY business_id ORDER BY ts) > INTERVAL 60 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM times
), numbered AS (
    SELECT business_id, ts,
           sum(starts) OVER (PARTITION BY business_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT business_id, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS session_start,
       strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS session_end, CAST(count(*) AS BIGINT) AS checkins
FROM numbered
GROUP BY business_id, session
