-- Attribute values that look like dict text but do not parse, or are cut short.
-- Dict text is turned into JSON for DuckDB; this holds for the single-quoted, unescaped keys
-- and True/False/None values these exports carry.
WITH entry_rows AS (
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
)
SELECT business_id, attribute_key, raw_value FROM entries
WHERE (raw_value LIKE '{%}' AND flags IS NULL) OR (raw_value LIKE '{%' AND raw_value NOT LIKE '%}')
