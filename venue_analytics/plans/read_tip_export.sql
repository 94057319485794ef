-- The tip export as read, every line one row.
SELECT * FROM tip
