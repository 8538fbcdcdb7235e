-- Published issue totals next to those without repeated rows and superseded amounts.
WITH published AS (
  SELECT prefix, product, substr(issdt, 1, 4) AS issueYear, count(*) AS n_rows, sum(issamt)::DECIMAL(28, 2) AS published_sum
  FROM security_raw GROUP BY ALL
), current_rows AS (
  SELECT DISTINCT * FROM security_raw
  WHERE UpdSrc = 'CORRECTION' OR PrefixId NOT IN (SELECT PrefixId FROM security_raw WHERE UpdSrc = 'CORRECTION')
), restated AS (
  SELECT prefix, product, substr(issdt, 1, 4) AS issueYear, count(*) AS n_current, sum(issamt)::DECIMAL(28, 2) AS restated_sum
  FROM current_rows GROUP BY ALL
)
SELECT p.prefix, p.product, p.issueYear, n_rows, coalesce(n_current, 0) AS n_current, published_sum, restated_sum,
       (coalesce(restated_sum, 0) - coalesce(published_sum, 0))::DECIMAL(29, 2) AS difference
FROM published p LEFT JOIN restated r
  ON p.prefix IS NOT DISTINCT FROM r.prefix AND p.product IS NOT DISTINCT FROM r.product
 AND p.issueYear IS NOT DISTINCT FROM r.issueYear
