-- Every broker record decoded, as read back from headerless CSV: an empty
-- key or value reads back as null.
SELECT nullif(decode(key), '') AS key, nullif(decode(value), '') AS value, topic, partition, "offset"
FROM broker_records
