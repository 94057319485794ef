-- Per elite year: distinct members holding it.
WITH years AS (
    SELECT user_id, trim(unnest(string_split(
               regexp_replace(elite, '(^|[^0-9])20,20([^0-9]|$)', '\12020\2', 'g'), ','))) AS year
    FROM reviewer
)
SELECT year, CAST(count(DISTINCT user_id) AS BIGINT) AS members FROM years WHERE year <> '' GROUP BY year
