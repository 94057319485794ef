-- Per business: check-ins, and the greatest and least piece as strings.
WITH events AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS check_in_date
    FROM checkin
    WHERE date IS NOT NULL
)
SELECT business_id,
       CAST(count(*) AS BIGINT) AS check_in_count,
       max(check_in_date) AS latest_checkout,
       min(check_in_date) AS first_checkout
FROM events
GROUP BY business_id
