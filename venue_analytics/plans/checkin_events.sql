-- One row per check-in piece of the packed lists.
SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS check_in_date
FROM checkin
WHERE date IS NOT NULL
