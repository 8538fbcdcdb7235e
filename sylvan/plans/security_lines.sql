-- Every securities row as one '|'-delimited line, nulls as empty fields.
SELECT concat_ws('|',
  coalesce(CAST(PrefixId AS VARCHAR), ''), coalesce(InsSrc, ''), coalesce(UpdSrc, ''),
  coalesce(InsDt, ''), coalesce(issdt, ''), coalesce(prefix, ''), coalesce(product, ''),
  coalesce(CAST(issamt AS VARCHAR), ''), coalesce(cusip, ''), coalesce(CAST(coupon AS VARCHAR), '')
) AS value
FROM security_raw
