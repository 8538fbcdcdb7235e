-- Sessions of each device, ended by more than ten quiet minutes.
WITH d AS (
  SELECT decode(key) AS device, timestamp,
         coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp)) > 600000000, true) AS opens
  FROM broker_records WHERE key IS NOT NULL
), s AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY device ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS session FROM d
)
SELECT device, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n FROM s GROUP BY device, session
