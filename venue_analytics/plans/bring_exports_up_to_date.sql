-- State of every business after folding later deliveries into the exports.
WITH latest AS (
    SELECT DISTINCT ON (business_id) business_id, is_open FROM business_delivery
    WHERE business_id IS NOT NULL ORDER BY business_id, version DESC),
events AS (SELECT DISTINCT event_id, kind, business_id, date FROM activity),
reviews AS (
    SELECT business_id, count(DISTINCT id) AS n FROM (
        SELECT business_id, review_id AS id FROM review
        UNION ALL SELECT business_id, event_id FROM events WHERE kind = 'review') GROUP BY 1),
tips AS (
    SELECT business_id, count(*) AS n FROM (
        SELECT business_id FROM tip
        UNION ALL SELECT business_id FROM events WHERE kind = 'tip') GROUP BY 1),
checkins AS (
    SELECT business_id, count(*) AS n, max(piece) AS latest FROM (
        SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS piece FROM checkin
        UNION ALL SELECT business_id, date FROM events WHERE kind = 'checkin') GROUP BY 1),
ids AS (
    SELECT business_id FROM business UNION SELECT business_id FROM latest
    UNION SELECT business_id FROM reviews UNION SELECT business_id FROM tips
    UNION SELECT business_id FROM checkins)
SELECT business_id, is_open, coalesce(r.n, 0) AS reviews, coalesce(t.n, 0) AS tips,
       coalesce(c.n, 0) AS checkins, latest AS latest_checkin
FROM ids LEFT JOIN latest USING (business_id) LEFT JOIN reviews r USING (business_id)
     LEFT JOIN tips t USING (business_id) LEFT JOIN checkins c USING (business_id)
WHERE business_id IS NOT NULL
