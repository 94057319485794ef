-- Review rows whose business or author is not in the exports.
SELECT r.review_id, r.user_id, r.business_id,
       r.business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
           AS missing_business,
       r.user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL) AS missing_user
FROM review r
WHERE r.business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
   OR r.user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
