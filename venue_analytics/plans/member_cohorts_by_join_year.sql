-- Members by join year: count, mean friend count, mean fans, members with elite years.
SELECT TRY_CAST(substring(member_since, 1, 4) AS INTEGER) AS join_year, CAST(count(*) AS BIGINT) AS members,
       avg(CASE WHEN friends IS NULL THEN -1 ELSE len(string_split(friends, ', ')) END) AS mean_friends,
       avg(fans) AS mean_fans,
       CAST(count(*) FILTER (WHERE trim(elite) <> '') AS BIGINT) AS elite_members
FROM reviewer
GROUP BY 1
