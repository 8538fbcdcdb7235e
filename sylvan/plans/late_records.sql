-- Records more than ten minutes older than the latest earlier record of their topic partition.
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM broker_records),
b AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM d
)
SELECT topic, partition, "offset", timestamp, (epoch_us(before) - epoch_us(timestamp))::BIGINT AS lag_us
FROM b WHERE epoch_us(before) - epoch_us(timestamp) > 600000000
