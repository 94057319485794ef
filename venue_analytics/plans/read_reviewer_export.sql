-- The reviewer export as read, every line one row.
SELECT * FROM reviewer
