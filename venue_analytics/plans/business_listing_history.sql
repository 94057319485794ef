-- Periods in which a listing's tracked columns stayed the same over the exports.
WITH current AS (
    SELECT DISTINCT ON (business_id, exported_at) *,
           (name, address, city, state, postal_code, stars, is_open)::VARCHAR AS tracked
    FROM business_delivery WHERE business_id IS NOT NULL
    ORDER BY business_id, exported_at, version DESC),
numbered AS (
    SELECT *, lag(tracked) OVER (PARTITION BY business_id ORDER BY version) AS before FROM current),
starts AS (SELECT * FROM numbered WHERE before IS DISTINCT FROM tracked)
SELECT business_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY business_id ORDER BY version) AS valid_to,
       name, address, city, state, postal_code, stars, is_open
FROM starts
