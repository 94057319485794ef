-- The review export as read, every line one row.
SELECT * FROM review
