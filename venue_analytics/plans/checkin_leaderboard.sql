-- Every business ranked by check-ins, then id.
WITH events AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS check_in_date
    FROM checkin
    WHERE date IS NOT NULL
), stats AS (
    SELECT business_id, CAST(count(*) AS BIGINT) AS check_in_count,
           max(check_in_date) AS latest_checkout, min(check_in_date) AS first_checkout
    FROM events
    GROUP BY business_id
)
SELECT CAST(row_number() OVER (ORDER BY check_in_count DESC, business_id) AS INTEGER) AS rank,
       business_id, check_in_count, latest_checkout, first_checkout
FROM stats
ORDER BY rank
