-- Key audit of every export: rows, NULL keys, distinct keys, repeated keys, repeated rows.
SELECT 'business' AS table_name, 'business_id' AS key_column,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT business_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT business_id FROM business WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM business)) AS BIGINT) AS repeated_rows
FROM business
UNION ALL
SELECT 'reviewer' AS table_name, 'user_id' AS key_column,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviewer)) AS BIGINT) AS repeated_rows
FROM reviewer
UNION ALL
SELECT 'review' AS table_name, 'review_id' AS key_column,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT review_id FROM review WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review)) AS BIGINT) AS repeated_rows
FROM review
UNION ALL
SELECT 'checkin' AS table_name, 'business_id' AS key_column,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE business_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT business_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT business_id FROM checkin WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM checkin)) AS BIGINT) AS repeated_rows
FROM checkin
UNION ALL
SELECT 'tip' AS table_name, 'user_id' AS key_column,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT user_id FROM tip WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tip)) AS BIGINT) AS repeated_rows
FROM tip
