-- Fifty equal-width bins of transaction_amount per class, empty bins included.
WITH v AS (SELECT is_fraud, transaction_amount AS x FROM fraud_txn WHERE transaction_amount IS NOT NULL),
r AS (SELECT is_fraud, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY 1),
s AS (SELECT is_fraud,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
w AS (SELECT *, (hi - lo) / 50 AS width FROM s),
b AS (SELECT v.is_fraud, least(49, CAST(floor((v.x - w.lo) / w.width) AS INTEGER)) AS bin
      FROM v JOIN w USING (is_fraud)),
c AS (SELECT is_fraud, bin, COUNT(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT w.is_fraud, w.lo, w.width, CAST(i.bin AS INTEGER) AS bin
      FROM w, range(0, 50) AS i(bin))
SELECT g.is_fraud, g.bin, g.lo + g.bin * g.width AS bin_start,
       g.lo + (g.bin + 1) * g.width AS bin_end, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.is_fraud = c.is_fraud AND g.bin = c.bin
