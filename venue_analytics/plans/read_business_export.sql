-- The business export as read, every line one row.
SELECT * FROM business
