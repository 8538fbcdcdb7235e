-- The securities table as read back from headerless pipe-delimited text
-- with inferred types: empty fields are null.
SELECT PrefixId::INTEGER AS _c0, nullif(InsSrc, '') AS _c1, nullif(UpdSrc, '') AS _c2,
       nullif(InsDt, '') AS _c3, nullif(issdt, '') AS _c4, nullif(prefix, '') AS _c5,
       nullif(product, '') AS _c6, CAST(issamt AS DOUBLE) AS _c7, nullif(cusip, '') AS _c8,
       coupon AS _c9
FROM security_raw
