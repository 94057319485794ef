-- Rows of every export that are rejected, repeated and written.
WITH judged AS (
    SELECT 'business' AS export, business_id IS NOT NULL AS good,
           row(business_id, name, address, city, state, postal_code, latitude, longitude, stars,
               review_count, is_open, list_sort(map_entries(attributes)), categories,
               list_sort(map_entries(hours)))::VARCHAR AS whole FROM business
    UNION ALL
    SELECT 'reviewer', user_id IS NOT NULL AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           AND length(member_since) = 19, reviewer::VARCHAR FROM reviewer
    UNION ALL
    SELECT 'review', review_id IS NOT NULL AND business_id IS NOT NULL AND user_id IS NOT NULL
           AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19,
           review::VARCHAR FROM review
    UNION ALL
    SELECT 'checkin', business_id IS NOT NULL, checkin::VARCHAR FROM checkin
    UNION ALL
    SELECT 'tip', business_id IS NOT NULL AND user_id IS NOT NULL
           AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19,
           tip::VARCHAR FROM tip)
SELECT export, count(*) AS rows_read,
       count(*) FILTER (WHERE good IS NOT TRUE) AS rows_rejected,
       count(*) FILTER (WHERE good) - count(DISTINCT whole) FILTER (WHERE good) AS rows_repeated,
       count(DISTINCT whole) FILTER (WHERE good) AS rows_written
FROM judged GROUP BY export
