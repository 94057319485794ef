-- Words by how many of a business's reviews and how few businesses have them.
WITH r AS (SELECT DISTINCT review_id, business_id, lower(text) AS text FROM review),
word AS (
    SELECT business_id, unnest(list_distinct(regexp_extract_all(text, '\p{L}+'))) AS word FROM r),
counted AS (SELECT business_id, word, count(*) AS reviews FROM word GROUP BY ALL),
scored AS (
    SELECT *, round(reviews * ln((SELECT count(DISTINCT business_id) FROM review)
                                 / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counted)
SELECT business_id,
       (row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word))::INT AS rank,
       word, reviews, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
