-- The securities table as stored.
SELECT * FROM security_raw
