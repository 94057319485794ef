-- Per star value: distinct reviews, mean words and mean characters of their whole texts.
WITH reviews AS (
    SELECT DISTINCT review_id, stars, text FROM review
)
SELECT stars, CAST(count(*) AS BIGINT) AS reviews,
       avg(len(list_filter(regexp_split_to_array(coalesce(text, ''), '\s+'), lambda w: w <> ''))) AS mean_words,
       avg(length(coalesce(text, ''))) AS mean_characters
FROM reviews
GROUP BY stars
