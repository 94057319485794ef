-- Categories of each valid listing row, lower-cased and split on ', '.
SELECT business_id, string_split(lower(categories), ', ') AS categories
FROM business
WHERE business_id IS NOT NULL AND categories IS NOT NULL
