-- Seeded 80/20 split per class: each class's quota of rows with the smallest md5('42:' || id).
WITH a AS (SELECT txn_id, is_fraud, md5('42:' || CAST(txn_id AS VARCHAR)) AS k FROM assemble_features),
n AS (SELECT COUNT(*) AS n, (2 * COUNT(*) + 9) // 10 AS n_test FROM a),
c AS (SELECT is_fraud, COUNT(*) AS n_c FROM a GROUP BY 1),
b AS (SELECT c.is_fraud, (n.n_test * c.n_c) // n.n AS base, (n.n_test * c.n_c) % n.n AS rem,
             n.n_test FROM c, n),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, is_fraud) AS ord,
             n_test - SUM(base) OVER () AS missing FROM b),
q AS (SELECT is_fraud, base + CASE WHEN ord <= missing THEN 1 ELSE 0 END AS quota FROM o),
r AS (SELECT a.*, row_number() OVER (PARTITION BY a.is_fraud ORDER BY a.k, a.txn_id) AS rn FROM a)
SELECT r.txn_id, r.is_fraud, CASE WHEN r.rn <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (is_fraud)
