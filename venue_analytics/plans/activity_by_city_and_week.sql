-- Weekly activity per city, counted under the city and open state a listing had at the time.
WITH events AS (
    SELECT DISTINCT event_id, kind, business_id, date FROM activity
    WHERE length(date) = 19 AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
placed AS (
    SELECT e.event_id, any_value(e.kind) AS kind, any_value(e.date) AS date,
           arg_max(row(b.state, b.city, b.is_open), b.version) AS listing
    FROM events e JOIN business_delivery b ON b.business_id = e.business_id AND b.exported_at <= e.date
    GROUP BY e.event_id)
SELECT listing[1] AS state, lower(trim(listing[2])) AS city,
       strftime(date_trunc('week', date::TIMESTAMP), '%Y-%m-%d') AS week,
       count(*) FILTER (WHERE kind = 'review') AS reviews, count(*) FILTER (WHERE kind = 'tip') AS tips,
       count(*) FILTER (WHERE kind = 'checkin') AS checkins,
       count(*) FILTER (WHERE listing[3] = 0) AS at_closed
FROM placed GROUP BY ALL
