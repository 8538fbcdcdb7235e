-- Current securities with typed dates: repeats once, corrections instead of what they correct.
WITH current_rows AS (
  SELECT DISTINCT * FROM security_raw
  QUALIFY NOT coalesce(bool_or(UpdSrc = 'CORRECTION') OVER (PARTITION BY PrefixId), false) OR coalesce(UpdSrc = 'CORRECTION', false)
)
SELECT PrefixId, prefix,
       translate(trim(product, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product,
       CASE WHEN regexp_full_match(issdt, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?|[0-9]{8}')
            THEN try_strptime(replace(issdt, '-', '')[1:8], '%Y%m%d')::DATE END AS issue_date,
       issamt, cusip, coupon,
       CASE WHEN regexp_full_match(InsDt, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(InsDt, '%Y%m%d %H:%M:%S') END AS inserted_at,
       coalesce(UpdSrc = 'CORRECTION', false) AS is_correction
FROM current_rows
