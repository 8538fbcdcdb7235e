-- The yearly issue summary after the years present in the summary of
-- corrected rows were replaced by that summary.
WITH all_rows AS (
  SELECT prefix, product, substr(issdt, 1, 4) AS issueYear,
         min(issamt) AS minIssamt, max(issamt) AS maxIssamt,
         sum(issamt)::DECIMAL(28, 2) AS sumIssamt
  FROM security_raw
  GROUP BY prefix, product, substr(issdt, 1, 4)
), fixes AS (
  SELECT prefix, product, substr(issdt, 1, 4) AS issueYear,
         min(issamt) AS minIssamt, max(issamt) AS maxIssamt,
         sum(issamt)::DECIMAL(28, 2) AS sumIssamt
  FROM security_raw WHERE UpdSrc = 'CORRECTION'
  GROUP BY prefix, product, substr(issdt, 1, 4)
)
SELECT prefix, product, minIssamt, maxIssamt, sumIssamt, issueYear FROM all_rows a
WHERE NOT EXISTS (SELECT 1 FROM fixes f WHERE f.issueYear IS NOT DISTINCT FROM a.issueYear)
UNION ALL
SELECT prefix, product, minIssamt, maxIssamt, sumIssamt, issueYear FROM fixes
