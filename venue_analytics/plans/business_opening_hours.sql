-- One row per listed weekday of each valid listing, with padded times and hours open.
WITH days AS (
    SELECT business_id, unnest(map_keys(hours)) AS day, unnest(map_values(hours)) AS raw_value
    FROM business
    WHERE business_id IS NOT NULL AND categories IS NOT NULL
), ends AS (
    SELECT business_id, day,
           string_split(raw_value, '-')[1] AS s, string_split(raw_value, '-')[2] AS e
    FROM days
), minutes AS (
    SELECT business_id, day,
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
    FROM ends
)
SELECT business_id, day,
       lpad(CAST(sm // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(sm % 60 AS VARCHAR), 2, '0') AS start_time,
       lpad(CAST(em // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(em % 60 AS VARCHAR), 2, '0') AS end_time,
       CAST(abs(em - sm) AS DOUBLE) / 60 AS duration_hours
FROM minutes
