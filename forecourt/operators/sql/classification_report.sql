-- Precision, recall, F1 and support per class of the rule flag, with summary rows.
WITH s AS (SELECT f.is_fraud AS actual, r.rule_flag AS predicted
           FROM fraud_txn f JOIN rule_risk_score r USING (txn_id)),
c AS (SELECT DISTINCT actual AS k FROM s UNION SELECT DISTINCT predicted FROM s),
m AS (SELECT k,
             (SELECT COUNT(*) FROM s WHERE actual = k AND predicted = k) AS tp,
             (SELECT COUNT(*) FROM s WHERE actual = k) AS support,
             (SELECT COUNT(*) FROM s WHERE predicted = k) AS pred_n
      FROM c),
p AS (SELECT k, tp, support,
             coalesce(CAST(tp AS DOUBLE) / NULLIF(pred_n, 0), 0.0) AS precision,
             coalesce(CAST(tp AS DOUBLE) / NULLIF(support, 0), 0.0) AS recall FROM m),
f AS (SELECT *, coalesce(2.0 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1 FROM p),
t AS (SELECT SUM(tp) AS tp, SUM(support) AS n, AVG(precision) AS mp, AVG(recall) AS mr, AVG(f1) AS mf,
             SUM(precision * support) AS wp, SUM(recall * support) AS wr, SUM(f1 * support) AS wf FROM f)
SELECT CAST(k AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(CAST(tp AS DOUBLE) / NULLIF(n, 0), 0.0), n FROM t
UNION ALL SELECT 'macro avg', mp, mr, mf, n FROM t
UNION ALL SELECT 'weighted avg', coalesce(wp / NULLIF(n, 0), 0.0), coalesce(wr / NULLIF(n, 0), 0.0),
                 coalesce(wf / NULLIF(n, 0), 0.0), n FROM t
