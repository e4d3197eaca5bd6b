-- Quartiles, whiskers and outlier count of account age per class.
WITH v AS (SELECT is_fraud, account_age_days AS x FROM fraud_txn WHERE account_age_days IS NOT NULL),
q AS (SELECT is_fraud, COUNT(*) AS n,
             CAST(quantile_cont(x, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(x, 0.5) AS DOUBLE) AS median,
             CAST(quantile_cont(x, 0.75) AS DOUBLE) AS q3
      FROM v GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr,
       CAST(min(CASE WHEN v.x >= f.lf THEN v.x END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN v.x <= f.hf THEN v.x END) AS DOUBLE) AS upper_whisker,
       COUNT(CASE WHEN v.x < f.lf OR v.x > f.hf THEN 1 END) AS outliers
FROM f JOIN v USING (is_fraud)
GROUP BY f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr
