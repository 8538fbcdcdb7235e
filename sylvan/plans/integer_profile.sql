-- Nulls, 32-bit integers and optional-minus digit strings among decoded keys and values.
WITH v AS (
  SELECT 'key' AS column_name, decode(key) AS t FROM broker_records
  UNION ALL
  SELECT 'value', decode(value) FROM broker_records
)
SELECT column_name, count(*)::BIGINT AS n_rows, count_if(t IS NULL)::BIGINT AS n_null,
       count_if(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)::BIGINT AS n_int32,
       count_if(regexp_full_match(t, '-?[0-9]+'))::BIGINT AS n_digits
FROM v GROUP BY column_name
