-- Key and value bytes of every broker record.
SELECT key, value FROM broker_records
