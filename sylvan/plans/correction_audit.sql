-- Original and corrected issue amounts of every corrected security.
WITH a AS (
  SELECT PrefixId,
         count(DISTINCT issamt) FILTER (WHERE UpdSrc IS DISTINCT FROM 'CORRECTION') AS n_original,
         count(DISTINCT issamt) FILTER (WHERE UpdSrc = 'CORRECTION') AS n_corrected,
         min(issamt) FILTER (WHERE UpdSrc IS DISTINCT FROM 'CORRECTION') AS original,
         min(issamt) FILTER (WHERE UpdSrc = 'CORRECTION') AS corrected
  FROM security_raw GROUP BY PrefixId HAVING count(*) FILTER (WHERE UpdSrc = 'CORRECTION') > 0
), b AS (
  SELECT *, CASE WHEN n_original = 1 THEN original END AS original_issamt,
         CASE WHEN n_corrected = 1 THEN corrected END AS corrected_issamt
  FROM a
)
SELECT PrefixId, original_issamt, corrected_issamt,
       (corrected_issamt::DECIMAL(19, 2) - original_issamt)::DECIMAL(19, 2) AS difference, n_original, n_corrected
FROM b
