-- Records past the first half of their topic partition's offsets, as text.
SELECT topic, partition, "offset", decode(value) AS value
FROM (SELECT *, max("offset") OVER (PARTITION BY topic, partition) AS newest FROM broker_records)
WHERE topic IN ('lines', 'readings') AND 2 * "offset" > newest
