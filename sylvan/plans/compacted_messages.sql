-- The newest message of every key; one without a value deletes its key.
WITH d AS (
  SELECT topic, partition, decode(key) AS key, value, "offset", timestamp,
         row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS place
  FROM broker_records WHERE key IS NOT NULL
)
SELECT topic, partition, key, decode(value) AS value, "offset", timestamp FROM d WHERE place = 1 AND value IS NOT NULL
