-- Every broker record decoded, with its time.
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp FROM broker_records
