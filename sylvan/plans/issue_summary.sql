-- Minimum, maximum and total issue amount per prefix, product and issue year.
SELECT prefix, product, substr(issdt, 1, 4) AS issueYear,
         min(issamt) AS minIssamt, max(issamt) AS maxIssamt,
         sum(issamt)::DECIMAL(28, 2) AS sumIssamt
  FROM security_raw
  GROUP BY prefix, product, substr(issdt, 1, 4)
