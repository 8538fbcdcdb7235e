-- Records between the offsets of 2026-03-10 and 2026-03-11, midnight UTC.
WITH offsets AS (
  SELECT topic, "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00') AS begin_at,
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-11 00:00:00+00') AS stop_at
  FROM broker_records GROUP BY ALL
)
SELECT topic, "partition", "offset", key, value
FROM broker_records JOIN offsets USING (topic, "partition")
WHERE "offset" >= begin_at AND (stop_at IS NULL OR "offset" < stop_at)
