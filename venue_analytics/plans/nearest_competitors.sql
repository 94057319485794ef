-- All pairs of open listings with a common category, ranked by distance.
WITH newest AS (
    SELECT DISTINCT ON (business_id) * FROM business_delivery WHERE business_id IS NOT NULL
    ORDER BY business_id, version DESC),
listing AS (
    SELECT business_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon,
           list_distinct([lower(trim(c)) FOR c IN string_split(categories, ',') IF trim(c) <> '']) AS cats
    FROM newest WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
pair AS (
    SELECT a.business_id, b.business_id AS competitor_id,
           2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km,
           len(list_intersect(a.cats, b.cats))::BIGINT AS shared_categories
    FROM listing a JOIN listing b ON a.business_id <> b.business_id AND list_has_any(a.cats, b.cats))
SELECT business_id,
       (row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id))::INT AS rank,
       competitor_id, distance_km, shared_categories
FROM pair QUALIFY rank <= 5
