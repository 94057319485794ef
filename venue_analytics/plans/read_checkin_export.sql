-- The checkin export as read, every line one row.
SELECT * FROM checkin
