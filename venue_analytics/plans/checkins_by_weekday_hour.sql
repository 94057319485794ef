-- Check-ins by ISO weekday and hour of the stated time.
WITH events AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS d
    FROM checkin
    WHERE date IS NOT NULL
), times AS (
    SELECT strptime(d, '%Y-%m-%d %H:%M:%S') AS ts FROM events WHERE coalesce((regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(d, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS checkins
FROM times
GROUP BY ALL
