-- Members active since 2019, with the friend lists that remain to them.
WITH seen AS (
    SELECT user_id, member_since AS date FROM reviewer UNION ALL SELECT user_id, date FROM review
    UNION ALL SELECT user_id, date FROM tip UNION ALL SELECT user_id, date FROM activity),
activity_of AS (SELECT user_id, max(date) AS last_active FROM seen GROUP BY user_id),
gone AS (
    SELECT coalesce(list(user_id), []) AS ids FROM reviewer JOIN activity_of USING (user_id)
    WHERE last_active < '2019-01-01'),
lists AS (
    SELECT user_id, last_active, string_split(friends, ', ') AS old,
           list_filter(string_split(friends, ', '),
                       lambda x: NOT list_contains(ids, x)) AS new
    FROM reviewer JOIN activity_of USING (user_id) CROSS JOIN gone
    WHERE last_active IS NULL OR last_active >= '2019-01-01')
SELECT user_id, last_active,
       CASE WHEN len(new) = 0 THEN 'None' ELSE array_to_string(new, ', ') END AS friends,
       coalesce(len(old) - len(new), 0) AS removed
FROM lists
