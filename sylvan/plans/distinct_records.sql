-- One row per broker record identity (topic, partition, offset).
SELECT DISTINCT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM broker_records
