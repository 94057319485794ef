-- Raw business rows and distinct non-NULL listing ids.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT business_id) AS BIGINT) AS distinct_business_id_count
FROM business
