-- Per business id seen anywhere: listed flag, distinct reviews, tips and check-ins.
WITH ids AS (
    SELECT business_id FROM business UNION SELECT business_id FROM review
    UNION SELECT business_id FROM tip UNION SELECT business_id FROM checkin
), r AS (
    SELECT business_id, count(DISTINCT review_id) AS n FROM review GROUP BY business_id
), t AS (
    SELECT business_id, count(*) AS n FROM tip GROUP BY business_id
), c AS (
    SELECT business_id, sum(CASE WHEN date IS NULL THEN 0 ELSE len(regexp_split_to_array(date, ',\s*')) END) AS n
    FROM checkin GROUP BY business_id
)
SELECT ids.business_id,
       ids.business_id IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) AS listed,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, CAST(coalesce(t.n, 0) AS BIGINT) AS tips,
       CAST(coalesce(c.n, 0) AS BIGINT) AS checkins
FROM ids LEFT JOIN r USING (business_id) LEFT JOIN t USING (business_id) LEFT JOIN c USING (business_id)
WHERE ids.business_id IS NOT NULL
