-- Every broker record with key and value decoded as UTF-8.
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset" FROM broker_records
