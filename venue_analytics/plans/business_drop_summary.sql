-- Raw business rows the dimension drops, by first failing reason, plus the kept rows.
WITH valid AS (
    SELECT * FROM business WHERE business_id IS NOT NULL AND categories IS NOT NULL
), attribute_values AS (
    SELECT business_id, regexp_replace(regexp_replace(v, '^u''(.*)''$', '\1'), '^''(.*)''$', '\1') AS unquoted
    FROM (SELECT business_id, unnest(map_values(attributes)) AS v FROM valid)
), labelled AS (
    SELECT DISTINCT business_id FROM attribute_values
    WHERE unquoted IS NOT NULL AND unquoted <> 'False'
), days AS (
    SELECT business_id, string_split(raw_value, '-')[1] AS s, string_split(raw_value, '-')[2] AS e
    FROM (SELECT business_id, unnest(map_values(hours)) AS raw_value FROM valid)
), minutes AS (
    SELECT business_id,
           CASE WHEN regexp_full_match(s, '[0-9]{1,2}:[0-9]{1,2}')
                  AND CAST(split_part(s, ':', 1) AS INTEGER) <= 23
                  AND CAST(split_part(s, ':', 2) AS INTEGER) <= 59
                 THEN CAST(split_part(s, ':', 1) AS INTEGER) * 60 + CAST(split_part(s, ':', 2) AS INTEGER)
            END AS sm,
           CASE WHEN regexp_full_match(e, '[0-9]{1,2}:[0-9]{1,2}')
                  AND CAST(split_part(e, ':', 1) AS INTEGER) <= 23
                  AND CAST(split_part(e, ':', 2) AS INTEGER) <= 59
                 THEN CAST(split_part(e, ':', 1) AS INTEGER) * 60 + CAST(split_part(e, ':', 2) AS INTEGER)
            END AS em
    FROM days
), weekly AS (
    SELECT business_id, CAST(sum(abs(em - sm)) AS DOUBLE) / 60 AS total_business_hours
    FROM minutes
    GROUP BY business_id
), dimension AS (
    SELECT valid.*, weekly.total_business_hours
    FROM valid JOIN labelled USING (business_id) JOIN weekly USING (business_id)
), hour_ids AS (
    SELECT DISTINCT business_id FROM days
), reasons AS (
    SELECT b.*,
           CASE WHEN b.business_id IS NULL THEN 'null_id'
                WHEN b.categories IS NULL THEN 'null_categories'
                WHEN b.business_id NOT IN (SELECT business_id FROM labelled) THEN 'no_attributes'
                WHEN b.business_id NOT IN (SELECT business_id FROM hour_ids) THEN 'no_hours'
           END AS reason
    FROM business b
)
SELECT coalesce(reason, 'kept') AS reason, CAST(count(*) AS BIGINT) AS rows
FROM reasons
GROUP BY coalesce(reason, 'kept')
