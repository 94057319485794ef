-- Valid listings with pooled sorted labels, weekly hours and lower-cased categories.
-- Dict text is turned into JSON for DuckDB; this holds for the single-quoted, unescaped keys
-- and True/False/None values these exports carry.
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
), entry_rows AS (
    SELECT business_id, unnest(map_keys(attributes)) AS attribute_key,
           unnest(map_values(attributes)) AS raw_value
    FROM business
    WHERE business_id IS NOT NULL AND categories IS NOT NULL
), unquoted AS (
    SELECT *, regexp_replace(regexp_replace(raw_value, '^u''(.*)''$', '\1'), '^''(.*)''$', '\1')
               AS unquoted_value
    FROM entry_rows
), as_json AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(replace(
               regexp_replace(raw_value, '([{,:]\s*)u''', '\1''', 'g'), '''', '"'),
               '(:\s*)True', '\1true', 'g'), '(:\s*)False', '\1false', 'g'), '(:\s*)None', '\1null', 'g')
               AS j
    FROM unquoted
    WHERE unquoted_value IS NOT NULL AND unquoted_value <> 'False'
), entries AS (
    SELECT business_id, attribute_key, raw_value, unquoted_value, flags,
           lower(CASE WHEN flags IS NOT NULL AND flags <> '' THEN attribute_key || ':' || flags
                      ELSE attribute_key END) AS label
    FROM (SELECT *, CASE WHEN raw_value LIKE '{%}' AND json_valid(j) THEN array_to_string(list_filter(
                          json_keys(j), lambda k: json_extract(j, '$."' || k || '"')::VARCHAR IN ('true', '1', '1.0')), ',')
                     END AS flags
          FROM as_json)
), labels AS (
    SELECT business_id, list(label ORDER BY label) AS overall_attributes FROM entries GROUP BY business_id
)
SELECT d.business_id, d.name, d.address, d.city, d.state, d.postal_code, d.latitude, d.longitude,
       d.stars, d.review_count, d.is_open, string_split(lower(d.categories), ', ') AS categories,
       l.overall_attributes, d.total_business_hours
FROM dimension d JOIN labels l ON d.business_id = l.business_id
