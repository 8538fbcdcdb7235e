-- The securities table as read back from CSV with a header: every column
-- text, empty fields null, the partition column last.
SELECT CAST(PrefixId AS VARCHAR) AS PrefixId, nullif(InsSrc, '') AS InsSrc, nullif(UpdSrc, '') AS UpdSrc,
       nullif(InsDt, '') AS InsDt, nullif(issdt, '') AS issdt, nullif(product, '') AS product,
       CAST(issamt AS VARCHAR) AS issamt, nullif(cusip, '') AS cusip, CAST(coupon AS VARCHAR) AS coupon,
       nullif(prefix, '') AS prefix
FROM security_raw
